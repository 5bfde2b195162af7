"""Gapless global positions of rows without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief.session import materialise

_ROW_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add each row's position (from 0) in the given total order.

    Rows are range-partitioned and sorted, numbered inside their partition, and shifted by the
    number of rows in earlier partitions. Only that count per partition is gathered, so no task
    holds more than its own range. The numbered rows are stored once, because a second
    evaluation could cut the ranges elsewhere. End the order with an id, so that many equal
    rows can be cut into several ranges.
    """
    if name in df.columns:
        raise ValueError(f"the rows already have a column {name}")
    # Stored first, because cutting the ranges reads the rows once before they are moved.
    numbered = materialise(
        materialise(df)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_at", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        numbered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    )
    return (
        numbered.join(F.broadcast(shifts), "_part")
        .withColumn(name, F.col("_shift") + F.col("_at"))
        .drop("_part", "_at", "_shift")
    )
