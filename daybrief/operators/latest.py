"""Latest row per key: the effect of many ordered keyed merges, computed in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief import weather


def latest_by(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, for every key, the row that sorts first by ``order`` (give descending columns).

    Planned as row_number() = 1, which Spark runs as a partial group limit before the shuffle and
    a final one after it: a hot key sends at most one row per input partition across the network.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def latest_per_key(readings: DataFrame) -> DataFrame:
    """Resolve the restatement log to the current raw table.

    One row per (location_name, valid_at), names compared exactly. The newest row wins by
    ingested_at, then source_run_id, then row_in_batch; its raw columns are copied unchanged, so a
    newer null replaces an older value. Exact repeats tie and any one of them is the same row.
    """
    order = [F.col(c).desc() for c in weather.READING_VERSION]
    return latest_by(readings, weather.KEY, order).select(*weather.RAW_COLUMNS)
