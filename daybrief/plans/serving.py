"""Serving plans: day lookup, gated verdicts, morning briefs and their outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief import weather
from daybrief.functions.clock import instant
from daybrief.operators import quality, serving
from daybrief.operators.latest import latest_per_key
from daybrief.operators.rollup import daily_conditions, stage_hourly
from daybrief.operators.verdicts import Limits, with_verdicts
from daybrief.plans import base
from daybrief.session import materialise
from daybrief.sources.tables import read_table


def gates(spark: SparkSession, folder: str, as_of: str, days: DataFrame, mart: DataFrame) -> DataFrame:
    return quality.gate_by_location(days, mart, base.places(spark, folder), instant(as_of))


def gated_verdicts(spark: SparkSession, folder: str, as_of: str = base.AS_OF) -> DataFrame:
    """Verdicts for every mart day, withheld where the place's gate is closed."""
    days, mart = base.place_days(spark, folder)
    days = serving.with_gate(mart, gates(spark, folder, as_of, days, mart))
    served = F.col("gate_open")
    v = with_verdicts(days, Limits.literal(), [*weather.MART_KEY, "gate_open"])
    return v.select(
        *weather.MART_KEY,
        "gate_open",
        F.when(served, "served").otherwise("refused").alias("status"),
        *[F.when(served, F.col(c)).alias(c) for c in ["bike_ok", "bike_reasons", "run_ok", "run_reasons"]],
    )


def day_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The mart facts each request needs, or found = false. Only the days asked for are built."""
    requests = read_table(spark, folder, "brief_requests")
    frame = materialise(serving.requests_with_day(requests, base.places(spark, folder)))
    asked = frame.select("location_name", F.col("day").alias("_day")).distinct()
    readings = base.readings(spark, folder).withColumn("_day", F.to_date("valid_at"))
    raw = latest_per_key(readings.join(asked, ["location_name", "_day"], "left_semi"))
    found = serving.lookup_day(frame, daily_conditions(stage_hourly(raw)))
    return found.select("request_id", "location_name", "day", "found", *serving.LOOKUP_FACTS)


def morning_brief(spark: SparkSession, folder: str, as_of: str = base.AS_OF) -> DataFrame:
    """One gated brief per request."""
    days, mart = base.place_days(spark, folder)
    return serving.morning_brief(
        read_table(spark, folder, "brief_requests"),
        read_table(spark, folder, "profiles"),
        base.places(spark, folder),
        mart,
        gates(spark, folder, as_of, days, mart),
    )


def brief_outcomes(spark: SparkSession, folder: str, as_of: str = base.AS_OF) -> DataFrame:
    """Served, refused and no-data requests per location."""
    return serving.brief_outcomes(morning_brief(spark, folder, as_of))


def profile_morning_page(spark: SparkSession, folder: str, as_of: str = base.AS_OF) -> DataFrame:
    """Every profile's gated page for its own local today."""
    days, mart = base.place_days(spark, folder)
    return serving.profile_pages(
        read_table(spark, folder, "profiles"),
        base.places(spark, folder),
        mart,
        gates(spark, folder, as_of, days, mart),
        instant(as_of),
    )
