"""Packing whole documents: nothing lost, and no sequence more than a full search needs."""

import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from daybrief.llm.best_fit import END_ID, best_fit, fix_dominant_sets, pack_whole
from daybrief.llm.pretokens import packed_ids
from tests.llm.texts import ODD, frame, made_up_texts


def fewest_bins(items, room):
    """The optimum, by trying everything."""
    items = sorted(items, reverse=True)
    best = len(items)

    def place(at, gaps):
        nonlocal best
        if len(gaps) >= best:
            return
        if at == len(items):
            best = len(gaps)
            return
        for gap in {g for g in gaps if g >= items[at]}:
            rest = list(gaps)
            rest[rest.index(gap)] -= items[at]
            place(at + 1, rest)
        place(at + 1, [*gaps, room - items[at]])

    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(4))
def test_fixed_sets_belong_to_a_best_packing(seed):
    rng = random.Random(seed)
    more = 0
    for _ in range(200):
        room = rng.choice([10, 20, 30])
        items = [rng.randint(1, room) for _ in range(rng.randint(0, 8))]
        left = Counter(items)
        fixed = fix_dominant_sets(left, room)
        rest = [size for size, n in left.items() for _ in range(n)]
        optimum = fewest_bins(items, room)
        assert sum(times for _, times in fixed) + fewest_bins(rest, room) == optimum
        plan = fixed + best_fit(left, room)
        packed = Counter()
        for sizes, times in plan:
            assert sum(sizes) <= room
            for size in sizes:
                packed[size] += times
        assert packed == Counter(items)
        more += sum(times for _, times in plan) - optimum
    assert more <= 2


def test_every_token_lies_in_one_piece_and_pieces_fill_sequences_without_gaps(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, *made_up_texts(50), "word " * 300]
    encoder, room = Tokenizer.from_file(tokenizer), 128
    pieces = pack_whole(frame(spark, texts), tokenizer, sequence=room).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids, at = [*encoder.encode(text or "", add_special_tokens=False).ids, END_ID], 0
        mine = sorted(by_document[i], key=lambda p: p.piece)
        assert [p.piece for p in mine] == list(range(len(mine))) and all(p.length == room for p in mine[1:])
        for p in mine:
            assert p.start == at and p.ids_crc32 == zlib.crc32(packed_ids(ids[at : at + p.length]))
            at += p.length
        assert at == len(ids) and (len(mine) == 1 or at > room)
    for held in by_sequence.values():
        at = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= room
    gaps = []
    for length in sorted((p.length for p in pieces), reverse=True):
        at = next((i for i, gap in enumerate(gaps) if gap >= length), len(gaps))
        gaps[at : at + 1] = [(gaps[at] if at < len(gaps) else room) - length]
    assert len(by_sequence) <= len(gaps)


def test_no_documents_and_no_ids(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert pack_whole(frame(spark, []), tokenizer).count() == 0
    unnamed = spark.createDataFrame([(None, "a"), (None, "a"), (1, None), (1, "b")], "doc_id bigint, text string")
    assert sorted(r.length for r in pack_whole(unnamed, tokenizer).collect()) == [1, 2, 2, 2]
