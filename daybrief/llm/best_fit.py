"""Best-fit packing of whole documents, after fixing the sets of documents that dominate all others."""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.llm.pretokens import packed_ids, piece_table
from daybrief.llm.ranking import with_position
from daybrief.llm.tables import documents, whole_text
from daybrief.llm.token_counts import tokenizer_file

SEQUENCE = 2048
END_ID = 0

Plan = list[tuple[tuple[int, ...], int]]


def whole_or_cut(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, sequence: int) -> DataFrame:
    """Documents of at most `sequence` tokens in one piece; longer ones as full pieces behind a shorter first one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = piece_table(tokenizer, packed_ids), packed_ids([END_ID])
        for batch in batches:
            rows, numbers, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                ids = b"".join(table.values_of(text.as_py())) + end
                total = len(ids) // 4
                bounds = [0, *range(total % sequence or sequence, total + 1, sequence)] if total > sequence else [0, total]
                for number, (low, high) in enumerate(zip(bounds, bounds[1:])):
                    rows.append(row)
                    numbers.append(number)
                    starts.append(low)
                    lengths.append(high - low)
                    sums.append(zlib.crc32(ids[4 * low : 4 * high]))
            columns = [pa.array(numbers, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), *columns], ["id", "piece", "start", "length", "ids_crc32"]
            )

    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint")


def dominant_set(size: int, counts: Counter, sizes: list[int], room: int) -> tuple[int, ...] | None:
    """A set with the item `size` that some best packing holds, if one can be proved; else None.

    `sizes` are the sizes still present, ascending, and `counts` their numbers. A set dominates
    another one if the other's items can be put into places that its own items leave: then
    exchanging them never costs a bin. Sets of up to three items are tried.
    """
    gap = room - size
    left = counts.copy()
    left[size] -= 1

    def largest(limit: int) -> int:
        """The largest size of at most `limit` that is left, or 0."""
        at = bisect_left(sizes, limit + 1) - 1
        while at >= 0 and not left[sizes[at]]:
            at -= 1
        return sizes[at] if at >= 0 else 0

    partner = largest(gap)
    if not partner:
        return (size,)
    if partner == gap:
        return size, partner
    # The smallest items show how many more can stand beside this one.
    smallest = []
    for s in sizes:
        smallest += [s] * min(left[s], 3 - len(smallest))
        if len(smallest) == 3:
            break
    if sum(smallest[:2]) > gap or len(smallest) < 2:
        return size, partner
    if len(smallest) == 3 and sum(smallest) <= gap:
        return None
    # At most two more fit. Look for a pair that the partner, alone or with the best third item, can't replace.
    left[partner] -= 1
    third = largest(gap - partner)
    left[partner] += 1
    for low in sizes:
        if 2 * low > gap:
            break
        if not left[low] or low <= third:
            continue
        left[low] -= 1
        high = largest(gap - low)
        left[low] += 1
        if high >= low and high + low > partner:
            return None
    return (size, partner, third) if third else (size, partner)


def fix_dominant_sets(counts: Counter, room: int) -> Plan:
    """Take out of `counts` every set that provably belongs to a best packing, many equal ones at once.

    Sizes are tried from the largest, again and again until none yields a set: each set taken
    shrinks the instance, which can make further sets provable.
    """
    plan, changed = [], True
    while changed:
        changed = False
        sizes = sorted(s for s, n in counts.items() if n)
        for size in reversed(sizes):
            while counts[size] and (chosen := dominant_set(size, counts, sizes, room)):
                need = Counter(chosen)
                times = min(counts[s] // n for s, n in need.items())
                counts.subtract({s: n * times for s, n in need.items()})
                plan.append((chosen, times))
                changed = True
    return plan


def best_fit(counts: Counter, room: int) -> Plan:
    """Best-fit decreasing over sizes: each item goes to the fullest bin that still holds it.

    Equal bins are kept as one entry with their number, so the work depends on the number of
    different sizes, not on the number of items.
    """
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    gaps: list[int] = []
    full: Plan = []

    def keep(items: tuple[int, ...], times: int, gap: int) -> None:
        if times and not gap:
            full.append((items, times))
        elif times:
            if gap not in open_bins:
                open_bins[gap] = []
                gaps.insert(bisect_left(gaps, gap), gap)
            open_bins[gap].append((items, times))

    for size in sorted((s for s, n in counts.items() if n), reverse=True):
        left = counts[size]
        while left:
            at = bisect_left(gaps, size)
            if at == len(gaps):
                items, times, gap = (), -(-left // (room // size)), room
            else:
                gap = gaps[at]
                items, times = open_bins[gap].pop()
                if not open_bins[gap]:
                    del open_bins[gap], gaps[at]
            each = gap // size
            whole = min(times, left // each)
            keep(items + (size,) * each, whole, gap - each * size)
            left -= whole * each
            rest = left if whole < times else 0
            if rest:
                keep(items + (size,) * rest, 1, gap - rest * size)
                left = 0
            if items:
                keep(items, times - whole - (rest > 0), gap)
    return full + [entry for entries in open_bins.values() for entry in entries]


def pack_sizes(counts: dict[int, int], room: int) -> Plan:
    """Bins of at most `room` for items given as size and number: sets of sizes and how often each is used."""
    left = Counter(counts)
    return fix_dominant_sets(left, room) + best_fit(left, room)


def places(plan: Plan, counts: dict[int, int]) -> list[tuple[int, int, int, int, int]]:
    """For each size and set: the ranks it takes (all items ranked by size), their first bin and their offset."""
    ranks, total = {}, 0
    for size in sorted(counts):
        ranks[size] = total
        total += counts[size]
    rows, first_bin = [], 0
    for items, times in plan:
        offset = 0
        for size in items:
            rows.append((size, ranks[size], ranks[size] + times, first_bin, offset))
            ranks[size] += times
            offset += size
        first_bin += times
    return rows


def pack_whole(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", sequence: int = SEQUENCE
) -> DataFrame:
    """Pack documents into as few sequences of at most `sequence` tokens as dominance and best fit find.

    Only documents longer than a sequence are cut. Only the histogram of piece lengths, which has
    `sequence` entries at most, reaches the driver. There a set of documents is fixed if it
    provably belongs to some best packing; the rest is packed by best fit. Pieces are ranked by
    length and id, and the rank of a piece gives its sequence and offset, so documents of one
    length spread over many tasks and none is moved again. A null text is empty and takes one
    token, the end id. Repeated rows and ids are packed once each; an empty table gives no rows.
    Other columns are ignored, whatever their names.
    """
    pieces = whole_or_cut(docs, tokenizer, id_col, text_col, sequence)
    ranked = with_position(pieces, [F.col("length"), F.col("id"), F.col("start")], "place")
    counts = {row.length: row["count"] for row in ranked.groupBy("length").count().collect()}
    seats = docs.sparkSession.createDataFrame(
        places(pack_sizes(counts, sequence), counts),
        "size bigint, low bigint, high bigint, first_sequence bigint, offset bigint",
    )
    here = (F.col("length") == F.col("size")) & (F.col("place") >= F.col("low")) & (F.col("place") < F.col("high"))
    return ranked.join(F.broadcast(seats), here).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.col("place") - F.col("low")).alias("sequence_id"), "offset",
    )


def documents_in_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into few sequences of 2,048 tokens; only longer documents are cut."""
    return pack_whole(documents(spark, folder), tokenizer_file())
