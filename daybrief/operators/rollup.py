"""Staging and the daily conditions mart.

The mart is one grouped aggregate: all-day, daylight and commute facts are conditional
aggregates over the same groups, so building it takes one scan and one shuffle, with partial
aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief import weather
from daybrief.functions.numbers import finite, max1, mean1, min1


def plausible() -> Column:
    """The row's temperature is a possible one."""
    t = F.col("temperature_c")
    return t.between(weather.TEMP_MIN_C, weather.TEMP_MAX_C) & ~F.isnan(t)


def stage_hourly(raw: DataFrame) -> DataFrame:
    """Current raw rows with a plausible temperature, plus calendar columns.

    Temperatures outside [-60, 60], null or NaN drop the whole hour, so its rain and wind go too.
    valid_date and valid_hour come from the local valid_at with no time-zone shift.
    """
    return raw.filter(plausible()).select(
        "location_name",
        "valid_at",
        F.to_date("valid_at").alias("valid_date"),
        F.hour("valid_at").cast("bigint").alias("valid_hour"),
        "temperature_c",
        "precipitation_prob",
        "wind_speed_kmh",
        "ingested_at",
        "source_run_id",
    )


def in_daylight(hour: Column) -> Column:
    return hour.between(weather.DAYLIGHT_FIRST_HOUR, weather.DAYLIGHT_LAST_HOUR)


def in_commute(hour: Column) -> Column:
    return hour.isin(*weather.COMMUTE_HOURS)


def _all_day() -> list[Column]:
    t, p, w = F.col("temperature_c"), F.col("precipitation_prob"), finite(F.col("wind_speed_kmh"))
    return [
        F.count(t).alias("hours_observed"),
        min1(t).alias("temp_min_c"),
        max1(t).alias("temp_max_c"),
        mean1(t).alias("temp_avg_c"),
        F.max(p).alias("precip_prob_max"),
        mean1(w).alias("wind_avg_kmh"),
        max1(w).alias("wind_max_kmh"),
    ]


def _daylight() -> list[Column]:
    band = in_daylight(F.col("valid_hour"))
    return [
        mean1(F.when(band, F.col("temperature_c"))).alias("daylight_temp_avg_c"),
        F.max(F.when(band, F.col("precipitation_prob"))).alias("daylight_precip_prob_max"),
    ]


def _commute() -> list[Column]:
    band = in_commute(F.col("valid_hour"))
    return [
        F.max(F.when(band, F.col("precipitation_prob"))).alias("commute_precip_prob_max"),
        max1(F.when(band, F.col("wind_speed_kmh"))).alias("commute_wind_max_kmh"),
    ]


def daily_rollup(staged: DataFrame) -> DataFrame:
    """All-day facts per location and day: count, min, max, exact means, peak rain, last ingest."""
    return staged.groupBy(*weather.MART_KEY).agg(
        *_all_day(), F.max("ingested_at").alias("last_ingested_at")
    )


def daylight_facts(staged: DataFrame) -> DataFrame:
    """Mean temperature and peak rain over local hours 7 to 20, per location and day."""
    return staged.groupBy(*weather.MART_KEY).agg(*_daylight())


def commute_facts(staged: DataFrame) -> DataFrame:
    """Peak rain and peak wind over local hours 8, 9, 17 and 18, per location and day."""
    return staged.groupBy(*weather.MART_KEY).agg(*_commute())


def daily_conditions(staged: DataFrame) -> DataFrame:
    """The daily conditions mart, facts only: one row per location and day with a staged hour."""
    return staged.groupBy(*weather.MART_KEY).agg(*day_facts()).select(*weather.MART_COLUMNS)


def day_facts() -> list[Column]:
    """The mart's aggregates over the hours of one place and day."""
    return [*_all_day(), *_daylight(), *_commute(), F.max("ingested_at").alias("last_ingested_at")]
