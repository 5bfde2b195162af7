"""Interpolated modified Kneser-Ney bigram model over a corpus, and text scores under it.

The model grows with the corpus, so no task ever holds all of it. Texts are turned once into chunks
of word numbers. Each chunk sends the hashes of its distinct word pairs, sorted, to the shards that
count them, and gets back its slice of the model: the counts of just those pairs and words. A
worker keeps the slice as sorted hash arrays in a memory-mapped file while it scores the chunk.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.llm.tables import documents, fold_of, stored, whole_text

CHUNK_TOKENS = 2_000_000
#: Word numbers with a fixed meaning in every chunk; neither string can be a word.
_START, _END = b" ", b"\n"
_ANSWER = "chunk bigint, kind int, shard int, data binary, totals array<bigint>"
#: Counts kept for each word: as a token; distinct words before it; tokens after it; distinct
#: words after it that follow once, twice, three times, four times, more often.
_WORD_COUNTS = 8
_PAIRS, _WORDS = 0, 1
_CODEC = pa.Codec("zstd", compression_level=1)


def pack(values: np.ndarray) -> bytes:
    """Compressed integers, stored byte plane by byte plane; sorted hashes are stored as steps."""
    if values.dtype == np.uint64 and len(values):
        values = np.diff(values, prepend=np.uint64(0))
    width = values.dtype.itemsize
    planes = np.ascontiguousarray(values.reshape(-1).view(np.uint8).reshape(-1, width).T)
    return np.int64(planes.size).tobytes() + _CODEC.compress(planes, asbytes=True)


def unpack(data: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(_CODEC.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True), np.uint8)
    values = np.ascontiguousarray(planes.reshape(width, -1).T).reshape(-1).view(dtype)
    return np.cumsum(values, dtype=np.uint64) if dtype == np.uint64 else values


class HashArray:
    """Values by 64-bit hash: two sorted arrays in a memory-mapped file that ends with the object."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        self._file = tempfile.TemporaryFile()
        hashes.tofile(self._file)
        values.tofile(self._file)
        self._file.flush()
        if len(hashes):
            self.hashes = np.memmap(self._file, hashes.dtype, "r", 0, hashes.shape)
            self.values = np.memmap(self._file, values.dtype, "r", hashes.nbytes, values.shape)
        else:
            self.hashes, self.values = hashes, values

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self.values[np.searchsorted(self.hashes, hashes)]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack texts into chunks: ids, training flags, token counts, word numbers and word hashes."""
    part, made = TaskContext.get().partitionId(), 0
    ids, train, lengths, tokens, size = [], [], [], [], 0
    numbers: defaultdict = defaultdict()

    def start() -> None:
        nonlocal numbers
        numbers = defaultdict()
        numbers.default_factory = numbers.__len__
        numbers[_START], numbers[_END]

    def packed() -> pa.RecordBatch:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
        columns = [np.array(train, np.uint8), np.array(lengths, np.uint32), np.concatenate(tokens)]
        data = [pa.array([pack(c)], pa.binary()) for c in columns] + [pa.array([hashes.tobytes()], pa.binary())]
        chunk = pa.array([(part << 24) + made], pa.int64())
        return pa.RecordBatch.from_arrays([chunk, pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(ids[0].type)), *data],
                                          ["chunk", "ids", "train", "lengths", "tokens", "words"])

    start()
    for batch in batches:
        for row, (text, learn) in enumerate(zip(batch["text"], batch["train"].to_pylist(), strict=True)):
            words = text.as_py().lower().split()
            words.append(_END)
            tokens.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
            ids.append(batch["id"].slice(row, 1))
            train.append(bool(learn))
            lengths.append(len(words))
            size += len(words)
            if size >= CHUNK_TOKENS:
                yield packed()
                ids, train, lengths, tokens, size, made = [], [], [], [], 0, made + 1
                start()
    if tokens:
        yield packed()


class Chunk:
    """A chunk's texts with their distinct word pairs in the order of the pairs' hashes."""

    def __init__(self, row: dict):
        self.words = np.frombuffer(row["words"], np.uint64)
        self.lengths = unpack(row["lengths"], np.uint32).astype(np.int64)
        self.tokens = unpack(row["tokens"], np.uint32)
        self.train = np.repeat(unpack(row["train"], np.uint8).astype(bool), self.lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths
        before = np.empty_like(self.tokens)
        before[1:] = self.tokens[:-1]
        before[self.starts] = 0
        pairs, self.place = np.unique(before.astype(np.uint64) << np.uint64(32) | self.tokens, return_inverse=True)
        first, second = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        mixed = (self.words[first] ^ (self.words[first] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + self.words[second]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        self.order = np.argsort(mixed)
        self.keys, self.first, self.second = mixed[self.order], first[self.order], second[self.order]
        self.word_order = np.argsort(self.words)


def _bounds(hashes: np.ndarray, shards: int) -> np.ndarray:
    edges = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])


def _send(chunk: int, hashes: np.ndarray, counts: np.ndarray, shards: int) -> list[tuple[int, int, bytes, bytes]]:
    edges = _bounds(hashes, shards)
    return [(i, chunk, pack(hashes[a:b]), pack(counts[a:b])) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]


def _sent(rows: list[tuple[int, int, bytes, bytes]]) -> pa.Table:
    shard, chunk, hashes, counts = zip(*rows, strict=True) if rows else ((),) * 4
    return pa.table([pa.array(shard, pa.int32()), pa.array(chunk, pa.int64()), pa.array(hashes, pa.binary()), pa.array(counts, pa.binary())],
                    names=["shard", "chunk", "hashes", "counts"])


def _answers(rows: list[tuple]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else ((),) * 5
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.int64()))
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["chunk", "kind", "shard", "data", "totals"])


def _count_pairs(shard: pa.Table) -> pa.Table:
    """Total count of each pair, sent back to every chunk that has it; the first such chunk owns it."""
    hashes = [unpack(x, np.uint64) for x in shard["hashes"].to_pylist()]
    counts = np.concatenate([unpack(x, np.uint32) for x in shard["counts"].to_pylist()])
    _, owner, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    answer = np.bincount(place, counts).astype(np.uint32)[place] << np.uint32(1)
    answer[owner] |= np.uint32(1)
    ends = np.cumsum([len(x) for x in hashes])
    parts = np.split(answer, ends[:-1])
    number = shard["shard"][0].as_py()
    return _answers([(c, _PAIRS, number, pack(p), None) for c, p in zip(shard["chunk"].to_pylist(), parts, strict=True)])


def _slice(answers: pa.Table, kind: int) -> np.ndarray:
    rows = sorted((r["shard"], r["data"]) for r in answers.select(["kind", "shard", "data"]).to_pylist() if r["kind"] == kind)
    return np.concatenate([unpack(data, np.uint32) for _, data in rows])


def _word_counts(chunk: Chunk, answers: np.ndarray) -> np.ndarray:
    """The chunk's share of each word's counts; a pair counts where it is owned."""
    total, size = (answers >> 1).astype(np.int64), len(chunk.words)
    owned = (answers & 1).astype(bool) & (total > 0)
    first, second, total = chunk.first[owned], chunk.second[owned], total[owned]
    columns = [np.bincount(chunk.tokens[chunk.train], minlength=size), np.bincount(second, minlength=size),
               np.bincount(first, total, minlength=size)]
    columns += [np.bincount(first[np.minimum(total, 5) == n], minlength=size) for n in range(1, 6)]
    return np.stack(columns, axis=1).astype(np.uint32)


def _count_words(shard: pa.Table) -> pa.Table:
    """Total counts of each word, sent back to every chunk that has it, and the shard's sums."""
    hashes = [unpack(x, np.uint64) for x in shard["hashes"].to_pylist()]
    counts = np.concatenate([unpack(x, np.uint32).reshape(-1, _WORD_COUNTS) for x in shard["counts"].to_pylist()])
    words, place = np.unique(np.concatenate(hashes), return_inverse=True)
    total = np.stack([np.bincount(place, c, minlength=len(words)) for c in counts.T], axis=1).astype(np.int64)
    sums = [int(total[:, 0].sum()), int((total[:, 0] > 0).sum()), int(total[:, 1].sum()), *map(int, total[:, 3:7].sum(axis=0))]
    sums += [int((total[:, 1] == n).sum()) for n in range(1, 5)]
    ends = np.cumsum([len(x) for x in hashes])
    parts = np.split(total.astype(np.uint32)[place], ends[:-1])
    number = shard["shard"][0].as_py()
    return _answers([
        (c, _WORDS, number, pack(p), None if i else sums) for i, (c, p) in enumerate(zip(shard["chunk"].to_pylist(), parts, strict=True))
    ])


def discounts(once: int, twice: int, thrice: int, four: int) -> np.ndarray:
    """Discounts for counts of 0, 1, 2, and 3 or more, from how many counts are 1 to 4."""
    if not (once and twice):
        return np.array([0, 0.5, 0.5, 0.5])
    share = once / (once + 2 * twice)
    found = [0, 1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / thrice if thrice else 0.5]
    return np.array([0, *np.clip(found[1:], [0.05, 0.05, 0.05], [0.95, 1.95, 2.95])])


def _scores(chunk: Chunk, pairs: np.ndarray, words: np.ndarray, sums: list[int]) -> list[np.ndarray]:
    """For each text: tokens, known tokens, unigram score and model score."""
    tokens, distinct, followed, *rest = sums
    by_pair, by_word = discounts(*rest[:4]), discounts(*rest[4:])
    table = HashArray(chunk.words[chunk.word_order], words.astype(np.float64))
    count, before, after, *steps = table[chunk.words].T
    base = np.log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))
    kept = np.maximum(before - by_word[np.minimum(before, 3).astype(int)], 0)
    taken = by_word[1] * rest[4] + by_word[2] * rest[5] + by_word[3] * (distinct - rest[4] - rest[5])
    lower = (kept + taken / (distinct + 1)) / followed if followed else np.full(len(count), 1 / (distinct + 1))
    left = by_pair[1] * steps[0] + by_pair[2] * steps[1] + by_pair[3] * (steps[2] + steps[3] + steps[4])
    seen = HashArray(chunk.keys, (pairs >> 1).astype(np.float64))[chunk.keys]
    held = np.maximum(seen - by_pair[np.minimum(seen, 3).astype(int)], 0)
    total, own = after[chunk.first], lower[chunk.second]
    chance = np.where(total > 0, (held + left[chunk.first] * own) / np.maximum(total, 1), own)
    log = np.empty(len(chance))
    log[chunk.order] = np.log10(chance)
    add = lambda values: np.add.reduceat(values, chunk.starts)
    return [chunk.lengths, add((count > 0).astype(np.int64)[chunk.tokens]), add(base[chunk.tokens]), add(log[chunk.place])]


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a bigram model of the texts where `train` holds.

    A text is its words, lower-cased in A-Z, and one end token. Words that no training text has
    share one unknown class. base_score is the smoothed unigram score. Counts cover all training
    texts: nothing is pruned or sampled. A null text is the end token alone; rows repeated under
    one id stay; an empty table gives an empty result; without training texts all scores are 0.
    """
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).cast("binary").alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    kind = texts.schema["id"].dataType.simpleString()
    chunks = stored(
        texts.mapInArrow(_chunks, f"chunk bigint, ids array<{kind}>, train binary, lengths binary, tokens binary, words binary")
    )
    shards = max(1, chunks.count())
    sent = "shard int, chunk bigint, hashes binary, counts binary"

    def send_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row)
                learnt = np.bincount(chunk.place[chunk.train], minlength=len(chunk.keys)).astype(np.uint32)[chunk.order]
                yield from _sent(_send(row["chunk"], chunk.keys, learnt, shards)).to_batches()

    def send_words(left: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        for row in left.to_pylist():
            chunk = Chunk(row)
            counts = _word_counts(chunk, _slice(answers, _PAIRS))[chunk.word_order]
            rows += _send(row["chunk"], chunk.words[chunk.word_order], counts, shards)
        return _sent(rows)

    data = chunks.drop("ids")
    pairs = stored(data.mapInArrow(send_pairs, sent).groupBy("shard").applyInArrow(_count_pairs, _ANSWER))
    words = stored(
        data.groupBy("chunk").cogroup(pairs.groupBy("chunk")).applyInArrow(send_words, sent)
        .groupBy("shard").applyInArrow(_count_words, _ANSWER)
    )
    sums = words.where("totals is not null").agg(*[F.sum(F.col("totals")[i]) for i in range(11)]).first()
    sums = [int(x or 0) for x in sums]

    def score(left: pa.Table, answers: pa.Table) -> pa.Table:
        parts = []
        for row in range(left.num_rows):
            one = left.slice(row, 1)
            found = _scores(Chunk(one.drop_columns(["ids"]).to_pylist()[0]), _slice(answers, _PAIRS),
                            _slice(answers, _WORDS).reshape(-1, _WORD_COUNTS), sums)
            parts.append(pa.table([one["ids"].combine_chunks().flatten(), *map(pa.array, found)],
                                  names=["id", "n_tokens", "n_known", "base_score", "score"]))
        return pa.concat_tables(parts) if parts else pa.table({"id": [], "n_tokens": [], "n_known": [], "base_score": [], "score": []})

    scored = chunks.groupBy("chunk").cogroup(pairs.union(words).groupBy("chunk")).applyInArrow(
        score, f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(sums[0]).cast("long")).withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of four fifths of the corpus; the rest is held out."""
    held_out = fold_of() == 1
    return score_texts(documents(spark, folder), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
