"""Finding benchmark passages in documents by SimHash windows and exact shingle similarity."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.llm.tables import documents, whole_text
from daybrief.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 15
ITEMS_PER_PASS = 50_000
_BAND_BITS = 8
_FILTER_BITS = 22
_KEPT_WORDS = 400_000
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)
#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found

    def shingles(self, text: bytes) -> np.ndarray:
        """One hash for each run of five words, in order."""
        words = text.translate(_FOLD).split()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        count = max(0, len(words) - SHINGLE + 1)
        mixed = np.zeros(count, np.uint64)
        for i, factor in enumerate(_MULTIPLIERS):
            mixed += hashes[i : i + count] * factor
        mixed ^= mixed >> np.uint64(29)
        return mixed * _MULTIPLIERS[0]


def _fingerprint(shingles: np.ndarray) -> int:
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(shingles), bitorder="little").view("<u8")[0])


def _bands(fingerprint: int) -> list[tuple[int, int]]:
    return [(band, fingerprint >> band * _BAND_BITS & 255) for band in range(64 // _BAND_BITS)]


class PassageIndex:
    """Benchmark items by the bands of their fingerprints and by their shingles.

    Two fingerprints within 15 bits differ by one bit at most in one of 8 bands, so looking up
    each band and its one-bit neighbours finds every item within the radius.
    """

    def __init__(self, items: list[tuple[int, bytes]]):
        words = WordHashes()
        self.items, self.bands, places = [], defaultdict(list), defaultdict(set)
        for name, text in items:
            shingles = words.shingles(text)
            if not len(shingles):
                continue
            number, fingerprint = len(self.items), _fingerprint(shingles)
            self.items.append((name, len(shingles), Counter(shingles.tolist()), fingerprint))
            for band in _bands(fingerprint):
                self.bands[band].append(number)
            for at, shingle in enumerate(shingles.tolist()):
                places[shingle].add((at, len(shingles)))
        self.places = dict(places)
        self.known = np.array(sorted(places), np.uint64)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.known >> np.uint64(64 - _FILTER_BITS)] = True

    def near(self, fingerprint: int) -> set[int]:
        """All items whose fingerprints lie within the radius."""
        flips = [0, *(1 << bit for bit in range(_BAND_BITS))]
        probed = {i for band, key in _bands(fingerprint) for flip in flips for i in self.bands.get((band, key ^ flip), ())}
        return {i for i in probed if (self.items[i][3] ^ fingerprint).bit_count() <= RADIUS}

    def search(self, shingles: np.ndarray, least: float) -> dict[int, tuple[float, int, int]]:
        """For each item found: its best similarity, the window's first word and the distance in bits.

        Windows have the length of an item. Only windows that share a shingle with an item of that
        length, lined up on it, are looked at; without a common shingle the similarity is zero.
        """
        hits = np.nonzero(self.maybe[shingles >> np.uint64(64 - _FILTER_BITS)])[0]
        windows = set()
        for at in hits.tolist():
            for place, length in self.places.get(int(shingles[at]), ()):
                start = max(0, min(at - place, len(shingles) - length))
                windows.add((start, length))
        best: dict[int, tuple[float, int, int]] = {}
        for start, length in sorted(windows):
            window = shingles[start : start + length]
            fingerprint, counts = _fingerprint(window), None
            for i in self.near(fingerprint):
                counts = counts or Counter(window.tolist())
                name, _, wanted, other = self.items[i]
                shared = (counts & wanted).total()
                likeness = shared / (counts.total() + wanted.total() - shared)
                if likeness >= least and likeness > best.get(name, (0,))[0]:
                    best[name] = (likeness, start, (fingerprint ^ other).bit_count())
        return best


def _find_in(texts: DataFrame, items: list[tuple[int, bytes]], similarity: float) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, words = PassageIndex(shared.value), WordHashes()
        for batch in batches:
            found = [
                (row, name, *match)
                for row, text in enumerate(batch["text"])
                for name, match in sorted(index.search(words.shingles(text.as_py()), similarity).items())
            ]
            rows, names, scores, starts, bits = zip(*found, strict=True) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), pa.array(names, pa.int64()), pa.array(scores, pa.float64()),
                 pa.array(starts, pa.int64()), pa.array(bits, pa.int32())],
                ["id", "item_id", "similarity", "first_word", "distance"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(searched, f"id {kind}, item_id bigint, similarity double, first_word bigint, distance int")


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """One row for each document and benchmark item whose passage the document holds.

    A passage counts if a window as long as the item has a weighted (multiset) Jaccard similarity
    of 0.8 or more on five-word shingles. Case and ASCII punctuation are ignored. Documents are
    read where they lie; the benchmark goes to them in passes of 50,000 items, so what is sent out
    stays bounded. Items or documents that are null or have fewer than five words match nothing;
    repeated documents are reported once for each row.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), whole_text().cast("binary").alias("text")).distinct()
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).cast("binary").alias("text"))
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).dropna().collect()
        hits = _find_in(texts, [(row.item_id, bytes(row.text)) for row in part], similarity)
        found = hits if found is None else found.union(hits)
    return found.withColumnRenamed("id", id_col)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold a passage of which benchmark item, and where."""
    return find_passages(documents(spark, folder), read_table(spark, folder, "benchmark"))
