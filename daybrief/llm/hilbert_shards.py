"""Sharding documents along a Hilbert curve over their metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.llm.ranking import with_position
from daybrief.llm.tables import documents, whole_text

BITS = 5
SHARDS = 16
_PREFIX_BYTES = 7


def as_number(column: str, kind: str) -> Column:
    """A number that sorts like the column: numbers as they are, texts by their first bytes."""
    if kind == "string":
        head = F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0")
        return F.conv(head, 16, 10).cast("double")
    return F.col(column).cast("double")


def quantised(df: DataFrame, columns: list[str], bits: int) -> DataFrame:
    """Replace each column by the number of its quantile, 0 to 2^bits - 1; null goes to 0.

    The cut points come from all rows; equal values always get the same number.
    """
    cells = 1 << bits
    numbers = {c: as_number(c, df.schema[c].dataType.simpleString()) for c in columns}
    steps = F.array(*[F.lit(i / cells) for i in range(1, cells)])
    cuts = df.agg(*[F.percentile_approx(numbers[c], steps, 10_000).alias(c) for c in columns]).first()
    return df.withColumns({c: _cuts_below(numbers[c], cuts[c] or []) for c in columns})


def _cuts_below(number: Column, cuts: list[float]) -> Column:
    points = F.array(*[F.lit(float(x)) for x in cuts]).cast("array<double>")
    return F.size(F.filter(points, lambda cut: cut < F.coalesce(number, F.lit(float("-inf")))))


def with_curve_index(df: DataFrame, columns: list[str], bits: int, name: str) -> DataFrame:
    """Add the position on a Hilbert curve of the cell that the columns (0 to 2^bits - 1) name.

    The columns are turned, bit by bit from the highest, into the curve's transposed index.
    """
    head = columns[0]
    for level in range(bits - 1, 0, -1):
        low = F.lit((1 << level) - 1)
        for column in columns:
            is_set = F.col(column).bitwiseAND(F.lit(1 << level)) != 0
            swap = F.col(head).bitwiseXOR(F.col(column)).bitwiseAND(low)
            turned = {head: F.when(is_set, F.col(head).bitwiseXOR(low)).otherwise(F.col(head).bitwiseXOR(swap))}
            if column != head:
                turned[column] = F.when(is_set, F.col(column)).otherwise(F.col(column).bitwiseXOR(swap))
            df = df.withColumns(turned)
    for before, column in zip(columns, columns[1:], strict=False):
        df = df.withColumn(column, F.col(column).bitwiseXOR(F.col(before)))
    last, flip = F.col(columns[-1]), F.lit(0)
    for level in range(bits - 1, 0, -1):
        flip = flip.bitwiseXOR(F.when(last.bitwiseAND(F.lit(1 << level)) != 0, F.lit((1 << level) - 1)).otherwise(F.lit(0)))
    df = df.withColumn("_flip", flip)
    df = df.withColumns({column: F.col(column).bitwiseXOR(F.col("_flip")) for column in columns})
    index = F.lit(0).cast("long")
    for level in range(bits - 1, -1, -1):
        for column in columns:
            bit = F.shiftright(F.col(column), level).bitwiseAND(F.lit(1)).cast("long")
            index = index * 2 + bit
    return df.withColumn(name, index).drop("_flip")


def assign_shards(
    docs: DataFrame, dimensions: tuple[str, ...] = ("lang", "source"), id_col: str = "doc_id", text_col: str = "text",
    shards: int = SHARDS, bits: int = BITS,
) -> DataFrame:
    """The shard and slot of every document, in runs along a Hilbert curve.

    The dimensions and the text's size are quantised over all rows, so documents that are alike in
    all of them lie close on the curve, and each shard covers narrow ranges of every dimension.
    Readers that filter on any of them can skip most shards. Runs are cut by row count: shards
    differ by one row at most, also if a third of all rows share one source. Nulls sort first, a
    null text has no bytes, repeated rows keep a slot each, an empty table gives an empty result.
    """
    keys = [f"_dim{i}" for i in range(len(dimensions))]
    light = docs.select(
        F.col(id_col).alias("_id"),
        (F.octet_length(whole_text(text_col)) + 1).cast("long").alias("size"),
        F.crc32(whole_text(text_col).cast("binary")).alias("text_crc32"),
        *[F.col(c).alias(k) for c, k in zip(dimensions, keys, strict=True)],
    ).withColumn("_size", F.col("size"))
    keys.append("_size")
    curved = with_curve_index(quantised(light, keys, bits), keys, bits, "_curve").drop(*keys)
    placed = with_position(curved, [F.col("_curve"), F.col("text_crc32"), F.col("_id")], "_place")
    rows = placed.count()
    shard = F.expr(f"(_place * {shards}) div {max(rows, 1)}")
    return placed.withColumn("shard", shard.cast("int")).select(
        F.col("_id").alias(id_col), "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("_place") - F.expr(f"(shard * {rows}L + {shards - 1}) div {shards}")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", **options) -> None:
    """Write the documents as one folder per shard, each in curve order."""
    placed = assign_shards(docs, id_col=id_col, **options).select(F.col(id_col).alias("_id"), "shard", "slot")
    whole = docs.join(placed, F.col(id_col).eqNullSafe(F.col("_id"))).drop("_id")
    (whole.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").drop("slot")
     .write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of 16 shards each document goes to, and where in it."""
    return assign_shards(documents(spark, folder))
