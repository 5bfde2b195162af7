"""Shared inputs of the plans: the current raw table and the mart derived from the readings log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.functions.clock import instant
from daybrief.operators import quality
from daybrief.operators.latest import latest_per_key
from daybrief.operators.rollup import daily_conditions, stage_hourly
from daybrief.session import materialise
from daybrief.sources.tables import read_table

# Reporting instant of the sample tables' scheduled run, naive UTC.
AS_OF = "2026-04-13 12:00:00"
# Split point between the stored state and a later batch for incremental plans, naive UTC.
CUTOFF = "2026-04-01 00:00:00"
# Days over which the sample forecasts were fetched.
FIRST_DAY, LAST_DAY = "2026-03-01", "2026-04-13"


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def places(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "places")


def raw(spark: SparkSession, folder: str) -> DataFrame:
    """The current raw table: the newest row per key of the readings log."""
    return latest_per_key(readings(spark, folder))


def staged(spark: SparkSession, folder: str) -> DataFrame:
    return stage_hourly(raw(spark, folder))


def mart(spark: SparkSession, folder: str) -> DataFrame:
    return daily_conditions(staged(spark, folder))


def place_days(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Figures and facts of every place and day, stored once, and the mart in them: all that checks,
    gates and pages need of the raw table."""
    days = materialise(quality.place_days(raw(spark, folder)))
    return days, quality.mart_days(days)


def recent_mart(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """The mart of the days that can be today somewhere at as_of; only their readings are scanned."""
    first, last = (F.to_date(instant(as_of) + F.make_dt_interval(hours=F.lit(h))) for h in (-12, 14))
    hour = F.col("valid_at")
    today = (hour >= first.cast("timestamp_ntz")) & (hour < F.date_add(last, 1).cast("timestamp_ntz"))
    return daily_conditions(stage_hourly(latest_per_key(readings(spark, folder).filter(today))))
