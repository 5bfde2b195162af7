"""Runs of repeating words against a search of every lag at every place."""

import random

import numpy as np

from daybrief.llm.periodic_runs import find_runs, periodic_runs
from tests.llm.texts import ODD, frame, made_up_texts


def every_run(words):
    """All runs, by comparing every word with the word at every distance."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        at = 0
        while at + lag < len(words):
            end = at
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end - at + lag >= max(12, 2 * lag):
                found.setdefault((at, end - at + lag), lag)
            at = end + 1
    return sorted([(start, length, lag) for (start, length), lag in found.items()], key=lambda r: (r[0], r[2]))


def with_repeats(words, rng):
    """The words, with stretches overwritten by repeats of what stands before them."""
    for _ in range(rng.randrange(4)):
        start, period = rng.randrange(len(words)), rng.randint(1, 20)
        for i in range(start + period, min(len(words), start + rng.randint(1, 90))):
            words[i] = words[i - period]
    return words


def test_runs_equal_an_exhaustive_search():
    rng, found = random.Random(4), 0
    for _ in range(1500):
        kinds = rng.choice([1, 2, 3, 10, 100])
        words = with_repeats([rng.randrange(kinds) for _ in range(rng.randint(1, 120))], rng)
        runs = [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()]
        assert runs == every_run(words)
        found += len(runs)
    assert found > 500


def test_long_uniform_text_is_one_run():
    assert find_runs(np.zeros(100_000, np.int64)).tolist() == [[0, 100_000, 1]]


def test_runs_and_shortened_texts_of_documents(spark):
    rng = random.Random(6)
    repeated = [" \n".join(with_repeats(text.split(), rng)) for text in made_up_texts(60)]
    texts = [*ODD, *repeated, "again and " * 3000]
    rows = periodic_runs(frame(spark, texts).repartition(3)).collect()
    assert len(rows) == len(texts) and any(r.runs for r in rows)
    for r in rows:
        words = (texts[r.doc_id] or "").encode().split()
        runs = every_run(words) if len(words) < 1000 else [(0, 6000, 2)]
        assert [tuple(run) for run in r.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    assert periodic_runs(frame(spark, [])).count() == 0
