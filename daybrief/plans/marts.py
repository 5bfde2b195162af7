"""Raw, staging and mart plans, and the verdicts over the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief import weather
from daybrief.operators import rollup
from daybrief.operators.verdicts import Limits, verdict_lines, with_verdicts
from daybrief.plans import base
from daybrief.sources.tables import read_table


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The current raw table: newest row per (location_name, valid_at) of the readings log."""
    return base.raw(spark, folder)


def stage_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Plausible current hours with valid_date and valid_hour."""
    return base.staged(spark, folder)


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """All-day facts per location and day."""
    return rollup.daily_rollup(base.staged(spark, folder))


def band_range_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Daylight (hours 7 to 20) mean temperature and peak rain per location and day."""
    return rollup.daylight_facts(base.staged(spark, folder))


def band_set_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Commute (hours 8, 9, 17, 18) peak rain and peak wind per location and day."""
    return rollup.commute_facts(base.staged(spark, folder))


def daily_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """The daily conditions mart."""
    return base.mart(spark, folder)


def daily_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Bike and run verdicts with reasons for every mart day, default thresholds."""
    return with_verdicts(base.mart(spark, folder), Limits.literal(), weather.MART_KEY)


def bike_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Bike-to-work verdict per mart day from commute rain and wind."""
    return daily_verdicts(spark, folder).select(*weather.MART_KEY, "bike_ok", "bike_reasons")


def run_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Run-outside verdict per mart day from the daylight mean temperature."""
    return daily_verdicts(spark, folder).select(*weather.MART_KEY, "run_ok", "run_reasons")


def verdict_text(spark: SparkSession, folder: str) -> DataFrame:
    """Both verdicts of every mart day as fixed-width text lines."""
    return verdict_lines(base.mart(spark, folder), Limits.literal(), weather.MART_KEY)


def verdicts_by_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile's own limits over every mart day of its home location.

    The join is on the exact location name; Spark picks broadcast or shuffle from the measured
    size of the profiles side.
    """
    profiles = read_table(spark, folder, "profiles").select(
        "profile_id",
        F.col("location_name").alias("home"),
        "max_bike_wind_kmh",
        "max_bike_precip_prob",
        "min_run_temp_c",
        "max_run_temp_c",
    )
    days = base.mart(spark, folder).join(profiles, F.col("location_name") == F.col("home"))
    return with_verdicts(days, Limits.from_columns(), ["profile_id", "location_name", "valid_date"])


def distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Location names of the current raw table, with their hour count and whether places knows them."""
    counts = base.raw(spark, folder).groupBy("location_name").agg(F.count(F.lit(1)).alias("n_hours"))
    names = base.places(spark, folder).select(F.col("name")).distinct()
    return counts.join(names, counts.location_name == names.name, "left").select(
        "location_name", "n_hours", F.col("name").isNotNull().alias("known")
    )
