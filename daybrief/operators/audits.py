"""Audits that explain failed checks: near-miss place names, bad loads, zone disagreements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief import weather
from daybrief.functions.clock import known_zone
from daybrief.functions.numbers import max1, mean1
from daybrief.operators.latest import latest_by, latest_per_key
from daybrief.operators.quality import range_violation
from daybrief.operators.rollup import daily_conditions, stage_hourly
from daybrief.operators.verdicts import Limits, with_verdicts
from daybrief.sources.payloads import keep_where, parse


def normalised_name(c: Column) -> Column:
    """Name compared without surrounding spaces and case."""
    return F.lower(F.trim(c))


def name_mismatches(raw: DataFrame, places: DataFrame) -> DataFrame:
    """Raw location names that equal no place exactly but one after trimming and case folding.

    Such rows never reach a place's gate, because every join on names is exact.
    """
    names = raw.groupBy("location_name").agg(F.count(F.lit(1)).alias("n_hours"))
    exact = places.select(F.col("name").alias("location_name"))
    unknown = names.join(exact, "location_name", "left_anti")
    p = places.select("place_id", F.col("name").alias("place_name"), normalised_name(F.col("name")).alias("_norm"))
    return unknown.withColumn("_norm", normalised_name(F.col("location_name"))).join(p, "_norm").select(
        "location_name", "place_id", "place_name", "n_hours"
    )


def load_quality(readings: DataFrame) -> DataFrame:
    """Per load of the readings log: rows, value problems by kind, and whether the load is bad.

    Exact repeated rows count once. A bad load has at least one row that breaks the value ranges
    and is still current, so it keeps a gate closed; rows that later loads replaced don't count.
    999.0 is the sentinel some loads carry instead of a temperature.
    """
    distinct = readings.repartition("source_run_id").dropDuplicates(["source_run_id", "row_in_batch"])
    t = F.col("temperature_c")
    # Whether a row breaks the ranges is found first, so that its values need not be shuffled.
    judged = readings.select(*weather.KEY, *weather.READING_VERSION, range_violation().alias("_broken"))
    newest = latest_by(judged, weather.KEY, [F.col(c).desc() for c in weather.READING_VERSION])
    current = newest.filter("_broken").groupBy(F.col("source_run_id").alias("_run")).agg(
        F.count(F.lit(1)).alias("still_out_of_range")
    )
    loads = distinct.groupBy("source_run_id").agg(
        F.min("ingested_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(t.isNull()).alias("null_temperature"),
        F.count_if(F.isnan(t)).alias("nan_temperature"),
        F.count_if(t == 999.0).alias("sentinel_temperature"),
        F.count_if(range_violation()).alias("out_of_range"),
        F.max(F.when(~F.isnan(t) & (t != 999.0), t)).alias("max_temperature"),
    )
    still = F.coalesce(F.col("still_out_of_range"), F.lit(0))
    return loads.join(current, F.col("source_run_id").eqNullSafe(F.col("_run")), "left").select(
        *loads.columns, still.alias("still_out_of_range"), (still > 0).alias("bad_load")
    )


def zone_disagreements(payloads: DataFrame, places: DataFrame) -> DataFrame:
    """Parsed payloads whose timezone field differs from the place's zone.

    Forecast hours are local to the place's zone from the places table; a document that names
    another zone is reported rather than used to shift hours.
    """
    p = keep_where(parse(payloads), F.col("parsed"))
    doc_zone = F.col("doc.timezone")
    zones = places.select(F.col("name").alias("location_name"), F.col("timezone").alias("place_timezone"))
    joined = p.select("payload_id", "run_id", "location_name", doc_zone.alias("payload_timezone")).join(
        zones, "location_name"
    )
    return keep_where(joined, ~F.col("payload_timezone").eqNullSafe(F.col("place_timezone"))).select(
        "payload_id", "run_id", "location_name", "payload_timezone", "place_timezone"
    ).dropDuplicates(["payload_id"])


def restatement_drift(readings: DataFrame) -> DataFrame:
    """Per location and day: how far each hour's newest forecast moved from the first one loaded.

    Per key, the first and the newest row come from one grouped aggregate (min_by and max_by over
    the restatement order), which Spark pre-aggregates before the shuffle. A change
    counts only when both values are plausible; changes are rounded like the mart.
    """
    order = F.struct("ingested_at", "source_run_id", "row_in_batch")
    values = F.struct("temperature_c", "precipitation_prob")
    per_key = readings.groupBy(*weather.KEY).agg(
        F.min_by(values, order).alias("first"),
        F.max_by(values, order).alias("last"),
        F.count_distinct("source_run_id").alias("loads"),
    )

    def plausible(t: Column) -> Column:
        return F.when(t.between(weather.TEMP_MIN_C, weather.TEMP_MAX_C) & ~F.isnan(t), t)

    temp_change = F.abs(plausible(F.col("last.temperature_c")) - plausible(F.col("first.temperature_c")))
    def possible(rain: Column) -> Column:
        return F.when(rain.between(0, 100), rain)

    rain_change = F.abs(possible(F.col("last.precipitation_prob")) - possible(F.col("first.precipitation_prob")))
    return per_key.groupBy("location_name", F.to_date("valid_at").alias("valid_date")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.max("loads").alias("max_loads"),
        mean1(temp_change).alias("mean_abs_temp_change_c"),
        max1(temp_change).alias("max_abs_temp_change_c"),
        F.max(rain_change).alias("max_abs_rain_change"),
    )


def advice_changes(readings: DataFrame, places: DataFrame) -> DataFrame:
    """Per place and day: the verdicts known the day before, the final ones, and whether they differ.

    The day before is judged by the place's own clock. Places without a known zone are left out;
    a day without any earlier forecast has no early verdict.
    """
    zones = places.select("place_id", F.col("name").alias("location_name"), "timezone").distinct().select(
        "place_id", "location_name", known_zone(F.col("timezone")).alias("zone")
    ).filter(F.col("zone").isNotNull())
    loaded_on = F.to_date(F.convert_timezone(F.lit("UTC"), F.col("zone"), F.col("ingested_at")))
    early = readings.join(zones, "location_name").filter(loaded_on < F.to_date("valid_at")).select(*readings.columns)

    def verdicts(rows: DataFrame, when: str) -> DataFrame:
        days = with_verdicts(daily_conditions(stage_hourly(latest_per_key(rows))), Limits.literal(), weather.MART_KEY)
        return days.select(*weather.MART_KEY, F.col("bike_ok").alias(f"bike_{when}"), F.col("run_ok").alias(f"run_{when}"))

    final = verdicts(readings, "final").join(zones, "location_name")
    return final.join(verdicts(early, "before"), weather.MART_KEY, "left").select(
        "place_id", *weather.MART_KEY,
        "bike_before", "bike_final", (F.col("bike_before") != F.col("bike_final")).alias("bike_changed"),
        "run_before", "run_final", (F.col("run_before") != F.col("run_final")).alias("run_changed"),
    )
