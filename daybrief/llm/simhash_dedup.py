"""Near-duplicate groups of documents by exact comparison of SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.llm.components import connected_components
from daybrief.llm.tables import documents, whole_text
from daybrief.session import materialise

SHINGLE = 3
RADIUS = 3
TILE = 2048
_STRIP = 512
_SEED = 42


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a UTF-8 text: a bit is set if over half of its word shingles' hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle, len(words)) - 1 :].tolist()
    counts, total = np.zeros(64, np.int64), len(stops)
    for at in range(0, total, 1 << 16):
        hashes = [
            xxhash.xxh64_intdigest(joined[a:b], _SEED)
            for a, b in zip(starts[at : at + (1 << 16)], stops[at : at + (1 << 16)], strict=False)
        ]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = SHINGLE) -> DataFrame:
    """(id, fp) of every row; fp holds the fingerprint's 64 bits as a long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(text.as_py(), shingle) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints.view(np.int64))], ["id", "fp"])

    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(hashed, f"id {texts.schema['id'].dataType.simpleString()}, fp bigint")


def links_between(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Rows (fingerprint, smallest fingerprint it is tied to) that connect all linked pairs of two tiles.

    Every pair is compared, but a dense group gives one row for each member, not one for each pair.
    """
    rows, columns = [], []
    for at in range(0, len(left), _STRIP):
        near = np.bitwise_count(left[at : at + _STRIP, None] ^ right[None, :]) <= radius
        i, j = np.nonzero(near)
        rows.append(i + at)
        columns.append(j)
    i, j = np.concatenate(rows), np.concatenate(columns)
    apart = left[i] != right[j]
    i, j = i[apart], j[apart]
    if not len(i):
        return np.empty((0, 2), np.int64)
    nodes, flat = np.unique(np.concatenate([left[i], right[j]]), return_inverse=True)
    i, j = flat[: len(i)], flat[len(i) :]
    label = np.arange(len(nodes))
    while True:
        lower = label.copy()
        np.minimum.at(lower, i, label[j])
        np.minimum.at(lower, j, lower[i])
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    tied = label != np.arange(len(nodes))
    return np.stack([nodes[tied], nodes[label[tied]]], axis=1)


def _quarter_counts() -> list[Column]:
    """Bit counts of the fingerprint's four 16-bit quarters."""
    return [F.bit_count(F.shiftrightunsigned("fp", 16 * q).bitwiseAND(F.lit(0xFFFF))).cast("long") for q in range(4)]


def _later_tiles(radius: int) -> list[int]:
    """Differences of tile numbers (base 32, one digit a quarter) that fingerprints within the radius can have.

    Flipping a bit changes one quarter's count by one, so the counts of two fingerprints within
    the radius differ by that much at most, added over the quarters. Each pair of tiles is named once.
    """
    steps = [d for d in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius]
    return sorted({n for d in steps if (n := sum(x * 32**i for i, x in enumerate(d))) >= 0})


def near_pairs(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(a, b) edges that connect all distinct fingerprints in `fp` within the radius.

    Fingerprints are tiled by their population counts, and only tile pairs whose counts can lie
    within the radius are compared, each in full. Tiles hold about 2,048 fingerprints; larger ones
    are split, so a task's memory is bounded.
    """
    tiled = prints.select("fp").withColumn(
        "tile", sum((count * 32**i for i, count in enumerate(_quarter_counts())), F.lit(0).cast("long"))
    )
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("parts"))
    tiles = materialise(
        tiled.join(F.broadcast(sizes), "tile")
        .groupBy("tile", F.pmod(F.xxhash64("fp"), F.col("parts")).alias("part"))
        .agg(F.collect_list("fp").alias("fps"))
    )
    steps = F.array(*[F.lit(n).cast("long") for n in _later_tiles(radius)])
    left = tiles.select(
        F.col("tile").alias("first"), F.col("part").alias("first_part"), F.col("fps").alias("left_fps"),
        F.explode(F.transform(steps, lambda n: F.col("tile") + n)).alias("tile"),
    )
    pairs = left.join(tiles, "tile").where("first != tile or first_part <= part").select("left_fps", "fps")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                links_between(np.asarray(a.values), np.asarray(b.values), radius)
                for a, b in zip(batch["left_fps"], batch["fps"], strict=True)
            ]
            links = np.concatenate([np.empty((0, 2), np.int64), *found])
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return pairs.mapInArrow(compared, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """Fingerprint and component of every document.

    Documents are linked if their fingerprints differ in at most `radius` bits; a component holds
    all that links reach and is named by its smallest id. Equal fingerprints are compared once,
    however many documents share them. Null and blank texts have fingerprint zero and are linked
    like any other; rows repeated under one id stay; an empty table gives an empty result.
    """
    prints = materialise(with_fingerprints(docs, id_col, text_col, shingle))
    distinct = materialise(prints.groupBy("fp").agg(F.min("id").alias("least")))
    roots = connected_components(near_pairs(distinct, radius))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = rooted.join(names, "root").select("fp", "component_id")
    return prints.join(members, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, within 3 of 64 fingerprint bits."""
    return near_duplicates(documents(spark, folder))
