"""Serving: look up the mart day a request needs, gate it, and render verdicts or say why not.

Requests, gates and mart rows meet through equi-joins on the exact location name (and day), so
Spark can broadcast whichever side is measured small and shuffle otherwise. The gate is
evaluated before any verdict, and every verdict column is null unless the request is served.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief import weather
from daybrief.functions.clock import known_zone, local_date
from daybrief.operators.verdicts import Limits, bike, render_line, run

LOOKUP_FACTS = [
    "temp_min_c",
    "temp_max_c",
    "daylight_temp_avg_c",
    "daylight_precip_prob_max",
    "commute_precip_prob_max",
    "commute_wind_max_kmh",
    "wind_max_kmh",
    "hours_observed",
]
PAGE_FACTS = ["temp_min_c", "temp_max_c", "daylight_precip_prob_max", "wind_max_kmh"]
LIMIT_COLUMNS = ["max_bike_wind_kmh", "max_bike_precip_prob", "min_run_temp_c", "max_run_temp_c"]


def place_zones(places: DataFrame) -> DataFrame:
    """name → checked zone (null when missing or unknown)."""
    return places.select(F.col("name").alias("z_name"), known_zone(F.col("timezone")).alias("zone"))


def requests_with_day(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Distinct requests with their day: target_date, else the local date at requested_at."""
    distinct = requests.dropDuplicates(["request_id"])
    zones = place_zones(places)
    joined = distinct.join(zones, distinct["location_name"] == zones["z_name"], "left")
    utc_day = local_date(F.col("requested_at"), F.col("zone"))
    return joined.withColumn("day", F.coalesce(F.col("target_date"), utc_day)).drop("z_name", "zone")


def lookup_day(frame: DataFrame, mart: DataFrame, day: str = "day", facts: Sequence[str] = LOOKUP_FACTS) -> DataFrame:
    """Add found and the mart facts of (location_name, day); nulls when the mart has no such row."""
    m = mart.select(
        F.col("location_name").alias("m_location"),
        F.col("valid_date").alias("m_date"),
        F.lit(True).alias("found"),
        *facts,
    )
    joined = frame.join(
        m, (frame["location_name"] == m["m_location"]) & (frame[day] == m["m_date"]), "left"
    ).drop("m_location", "m_date")
    return joined.withColumn("found", F.coalesce(F.col("found"), F.lit(False)))


def with_gate(frame: DataFrame, gates: DataFrame) -> DataFrame:
    """Add gate_open by exact place name; names without a gate are closed."""
    g = gates.select(F.col("name").alias("g_name"), F.col("gate_open").alias("g_open"))
    joined = frame.join(g, frame["location_name"] == g["g_name"], "left")
    return joined.withColumn("gate_open", F.coalesce(F.col("g_open"), F.lit(False))).drop("g_name", "g_open")


def with_limits(frame: DataFrame, profiles: DataFrame, profile_id: str = "profile_id") -> DataFrame:
    """Add the four limits of the frame's profile; a null or unknown profile takes the defaults."""
    p = profiles.select(F.col("profile_id").alias("p_id"), *[F.col(c).alias(f"p_{c}") for c in LIMIT_COLUMNS])
    joined = frame.join(p, frame[profile_id] == p["p_id"], "left")
    for c in LIMIT_COLUMNS:
        default = F.lit(getattr(weather.DEFAULT_THRESHOLDS, c))
        joined = joined.withColumn(c, F.when(F.col("p_id").isNotNull(), F.col(f"p_{c}")).otherwise(default))
    return joined.drop("p_id", *[f"p_{c}" for c in LIMIT_COLUMNS])


def outcome(gate_open: Column, found: Column) -> Column:
    """refused (gate closed) before no_data (no mart row) before served."""
    return F.when(~gate_open, "refused").when(~found, "no_data").otherwise("served")


def heading(location: Column, day: Column) -> Column:
    """'<place> — Sunday 05 April 2026'."""
    return F.concat(location, F.lit(weather.HEADING_SEPARATOR), F.date_format(day, weather.HEADING_DATE_FORMAT))


def page(frame: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Render a gated page from a frame holding location_name, day, gate_open, found, the page
    facts, commute and daylight facts, and the limit columns."""
    served = F.col("status") == "served"
    limits = Limits.from_columns()
    bike_ok, bike_reasons = bike(limits)
    run_ok, run_reasons = run(limits)

    def when_served(c: Column) -> Column:
        return F.when(served, c)

    with_status = frame.withColumn("status", outcome(F.col("gate_open"), F.col("found")))
    return with_status.select(
        *keep,
        "status",
        when_served(heading(F.col("location_name"), F.col("day"))).alias("heading"),
        *[when_served(F.col(c)).alias(c) for c in PAGE_FACTS],
        when_served(render_line(bike_ok, weather.BIKE_QUESTION, bike_reasons)).alias("bike_line"),
        when_served(render_line(run_ok, weather.RUN_QUESTION, run_reasons)).alias("run_line"),
    )


def morning_brief(requests: DataFrame, profiles: DataFrame, places: DataFrame, mart: DataFrame, gates: DataFrame) -> DataFrame:
    """One gated brief per distinct request: refused, no_data, or served with both verdict lines."""
    frame = requests_with_day(requests, places)
    frame = with_gate(frame, gates)
    frame = lookup_day(frame, mart, facts=sorted(set(PAGE_FACTS + LOOKUP_FACTS)))
    frame = with_limits(frame, profiles)
    return page(frame, ["request_id", "location_name", "day"])


def brief_outcomes(briefs: DataFrame) -> DataFrame:
    """Requests per (location_name, status)."""
    return briefs.groupBy("location_name", "status").agg(F.count_distinct("request_id").alias("n_requests"))


def profile_pages(profiles: DataFrame, places: DataFrame, mart: DataFrame, gates: DataFrame, as_of: Column) -> DataFrame:
    """Every profile's page for its own local today, under its own limits."""
    zones = place_zones(places)
    frame = profiles.join(zones, profiles["location_name"] == zones["z_name"], "left")
    frame = frame.withColumn("day", local_date(as_of, F.col("zone"))).drop("z_name", "zone")
    frame = with_gate(frame, gates)
    frame = lookup_day(frame, mart, facts=sorted(set(PAGE_FACTS + LOOKUP_FACTS)))
    return page(frame, ["profile_id", "location_name", "day"])


def place_pages(places: DataFrame, mart: DataFrame, gates: DataFrame, as_of: Column) -> DataFrame:
    """Every place's page for its own local today, under the default limits."""
    frame = places.select(
        "place_id", "name", F.col("name").alias("location_name"), local_date(as_of, F.col("timezone")).alias("day")
    )
    frame = lookup_day(with_gate(frame, gates), mart, facts=sorted(set(PAGE_FACTS + LOOKUP_FACTS)))
    limits = {c: F.lit(getattr(weather.DEFAULT_THRESHOLDS, c)) for c in LIMIT_COLUMNS}
    return page(frame.withColumns(limits), ["place_id", "name", "day"])
