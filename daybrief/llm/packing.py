"""Packing documents into training sequences by cutting-stock column generation."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybrief.llm.pretokens import packed_ids, piece_table
from daybrief.llm.ranking import with_position
from daybrief.llm.tables import documents, whole_text
from daybrief.llm.token_counts import tokenizer_file

SEQUENCE = 2048
END_ID = 1
GRID = 8
GAP = 1e-3
_PIECE = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def cut_into_pieces(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, sequence: int) -> DataFrame:
    """Token pieces of every document: full sequences, then what is left over."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end, width = piece_table(tokenizer, packed_ids), packed_ids([END_ID]), 4 * sequence
        for batch in batches:
            rows, starts, lengths, sums, totals = [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                ids = b"".join(table.values_of(text.as_py())) + end
                for at in range(0, len(ids), width):
                    piece = ids[at : at + width]
                    rows.append(row)
                    starts.append(at // 4)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                    totals.append(len(ids) // 4)
            longs = [pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), *longs],
                ["id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    return texts.mapInArrow(cut, f"id {texts.schema['id'].dataType.simpleString()}, {_PIECE}")


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits the room (unbounded knapsack)."""
    value, chosen = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        value[space], chosen[space] = value[space - 1], -1
        fits = np.searchsorted(sizes, space, "right")
        if fits:
            options = prices[:fits] + value[space - sizes[:fits]]
            best = int(options.argmax())
            if options[best] > value[space] + 1e-12:
                value[space], chosen[space] = options[best], best
    counts, space = np.zeros(len(sizes)), room
    while space > 0:
        if chosen[space] < 0:
            space -= 1
        else:
            counts[chosen[space]] += 1
            space -= sizes[chosen[space]]
    return float(value[room]), counts


def cutting_stock(demand: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (copies of each size) and how often to use each, covering the demand exactly.

    The linear program over patterns is solved by the simplex method. Each step prices a new
    pattern by knapsack, until none would save more than a thousandth (GAP). Its solution is rounded down; the few items
    then left are packed largest first. Work and memory depend on the number of sizes alone.
    """
    sizes = np.array(sorted(size for size, n in demand.items() if n > 0), dtype=np.int64)
    if not len(sizes):
        return []
    wanted = np.array([demand[int(size)] for size in sizes], dtype=float)
    basis = np.diag((room // sizes).astype(float))
    inverse, used = np.diag(1 / np.diag(basis)), wanted / np.diag(basis)
    for _ in range(40 * len(sizes)):
        value, column = best_pattern(inverse.sum(axis=0), sizes, room)
        if value <= 1 + GAP:
            break
        change = inverse @ column
        rising = change > 1e-9
        ratios = np.where(rising, used / np.where(rising, change, 1), np.inf)
        out = int(ratios.argmin())
        used -= ratios[out] * change
        used[out] = ratios[out]
        basis[:, out] = column
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
    left = wanted.astype(np.int64)
    plan: Counter = Counter()
    for column, times in zip(basis.T.astype(np.int64), np.floor(used + 1e-6).astype(np.int64), strict=True):
        held = column > 0
        times = min(int(times), int((left[held] // column[held]).min()))
        if times > 0:
            plan[tuple(column)] += times
            left -= times * column
    while left.any():
        column, space = np.zeros_like(left), room
        for i in range(len(sizes) - 1, -1, -1):
            column[i] = min(left[i], space // sizes[i])
            space -= column[i] * sizes[i]
        held = column > 0
        times = int((left[held] // column[held]).min())
        plan[tuple(column)] += times
        left -= times * column
    return [({int(s): int(n) for s, n in zip(sizes, column, strict=True) if n}, times) for column, times in plan.items()]


def seat_ranges(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each size and pattern: the ranks it takes, its first sequence, copies and first seat."""
    taken: Counter = Counter()
    ranges, sequence = [], 0
    for pattern, times in plan:
        seat = 0
        for size, copies in sorted(pattern.items(), reverse=True):
            ranges.append((size, taken[size], taken[size] + copies * times, sequence, copies, seat))
            taken[size] += copies * times
            seat += copies
        sequence += times
    return ranges


def pack(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", sequence: int = SEQUENCE
) -> DataFrame:
    """Place every token of every document in sequences of at most `sequence` tokens.

    Documents longer than a sequence are cut into full ones and a rest. Lengths are rounded up to
    a grid of 8 tokens, and only the histogram over that grid reaches the driver, which chooses
    the patterns. Pieces are ranked by length and id, and a piece's rank decides its sequence and
    seat, so many documents of one length spread over many tasks. A null text is empty and takes
    one token (the end id). Repeated rows are packed once each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = cut_into_pieces(docs, tokenizer, id_col, text_col, sequence)
    pieces = pieces.withColumn("units", F.ceil(F.col("length") / GRID).cast("long"))
    ranked = with_position(pieces, [F.col("units"), F.col("id"), F.col("start")], "place")
    counts = {row.units: row["count"] for row in ranked.groupBy("units").count().collect()}
    ranges = seat_ranges(cutting_stock(counts, sequence // GRID))
    first, total = {}, 0
    for units in sorted(counts):
        first[units] = total
        total += counts[units]
    seats = spark.createDataFrame(
        [(units, first[units] + low, first[units] + high, at, copies, seat) for units, low, high, at, copies, seat in ranges],
        "units bigint, low bigint, high bigint, sequence_from bigint, copies bigint, seat_from bigint",
    )
    seated = ranked.join(
        F.broadcast(seats), (ranked.units == seats.units) & (F.col("place") >= F.col("low")) & (F.col("place") < F.col("high"))
    ).select(
        "id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("sequence_from") + F.expr("(place - low) div copies")).alias("sequence_id"),
        (F.col("seat_from") + (F.col("place") - F.col("low")) % F.col("copies")).alias("seat"),
    )
    before = Window.partitionBy("sequence_id").orderBy("seat").rowsBetween(Window.unboundedPreceding, -1)
    return seated.select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 2,048-token training sequences with little padding."""
    return pack(documents(spark, folder), tokenizer_file())
