"""Fill-in-the-middle texts: exact cuts, and outputs from which the text can be rebuilt."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from daybrief.llm.fill_in_middle import RankIndex, fill_in_middle, restored, token_ends
from tests.llm.texts import ODD, frame, made_up_texts

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    """n, form and output, token by token."""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", text
    low, high = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
    if h[3] % 100 < 80:
        return len(tokens), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rank_index_is_exact_for_any_spacing():
    rng = random.Random(1)
    for size in (1, 2, 255, 257, 3000):
        for steps in ([1], [1, 5, 7], [1, 2, 90_000]):
            offsets = np.cumsum([0, *rng.choices(steps, k=size - 1)])
            index = RankIndex(offsets)
            assert [index[rank] for rank in range(size)] == offsets.tolist()
    assert len(RankIndex(np.arange(0, 60_000, 6)).slopes) == 1


def test_token_ends_equal_the_pattern():
    rng = random.Random(2)
    for _ in range(500):
        text = "".join(rng.choices([" ", "\n", "\x0b", "\x1c", "a", "é", "😀", "　"], k=rng.randrange(20)))
        assert token_ends(text).tolist() == [m.end() for m in TOKEN.finditer(text)]


def test_outputs_and_restored_texts(spark):
    marks = ["a <P> b", "< <P", "P> S> <S", "<M>"]
    texts = [*ODD, *marks, *made_up_texts(80), "many words\n" * 4000]
    docs = frame(spark, texts).repartition(3)
    rows = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n, r.form, r.output) == expected(r.doc_id, text) and r.back == text
        assert (r.prefix_chars is None) == (r.middle_chars is None) == (r.form == "plain")
        if r.form != "plain":
            assert r.output.endswith("<M>" + text[r.prefix_chars : r.prefix_chars + r.middle_chars])
    assert fill_in_middle(docs.limit(0)).count() == 0
    assert fill_in_middle(docs.withColumn("doc_id", F.lit(None).cast("long"))).count() == len(texts)
