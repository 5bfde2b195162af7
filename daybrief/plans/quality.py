"""Quality plans: table-wide and per-place checks, the report and the gate."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief import weather
from daybrief.functions.clock import instant, local_date, local_wall_clock
from daybrief.operators import audits, history, quality
from daybrief.operators.rollup import daily_conditions, stage_hourly
from daybrief.sources.tables import read_table
from daybrief.plans import base
from daybrief.session import materialise


log = logging.getLogger(__name__)


def check_freshness(spark: SparkSession, folder: str, as_of: str = base.AS_OF) -> DataFrame:
    """Is the newest raw ingest under 24 hours old at as_of?"""
    return quality.check_freshness(base.readings(spark, folder), instant(as_of))


def check_coverage(
    spark: SparkSession, folder: str, as_of: str = base.AS_OF, zone: str = weather.DEFAULT_ZONE
) -> DataFrame:
    """Does the mart hold a row for today in the check's zone?"""
    return quality.check_coverage(base.recent_mart(spark, folder, as_of), instant(as_of), zone)


def check_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Mart days with fewer than 20 hours, and the first three of them."""
    return quality.check_completeness(materialise(base.mart(spark, folder)))


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with impossible or missing values, over all history."""
    return quality.check_ranges(base.raw(spark, folder))


def check_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by more than one raw row."""
    return quality.check_grain(base.raw(spark, folder))


def quality_checks(
    spark: SparkSession, folder: str, as_of: str = base.AS_OF, zone: str = weather.DEFAULT_ZONE
) -> DataFrame:
    """The five checks with severity and detail.

    Also prints a line for each check, and logs a warning if the gate is closed. The report has
    five rows, so bringing it to the driver is bounded.
    """
    days, mart = base.place_days(spark, folder)
    report = materialise(quality.quality_report(days, mart, instant(as_of), zone))
    lines = quality.report_lines(report).collect()
    for row in sorted(lines, key=lambda r: weather.CHECKS.index(r.name)):
        print(row.line)
    outcome = quality.gate(report).first()
    if not outcome.gate_open:
        log.warning("serving is refused: %s", outcome.summary)
    return report


def quality_gate(
    spark: SparkSession, folder: str, as_of: str = base.AS_OF, zone: str = weather.DEFAULT_ZONE
) -> DataFrame:
    """Whether serving may proceed, with the failed blocking checks."""
    return quality.gate(quality_checks(spark, folder, as_of, zone))


def freshness_tiers(spark: SparkSession, folder: str, as_of: str = base.AS_OF) -> DataFrame:
    """pass / warn after 8 hours / error after 24 hours."""
    return quality.freshness_tiers(base.readings(spark, folder), instant(as_of))


def schema_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Declared not-null, accepted-range and unique tests on staging and the mart."""
    raw = materialise(base.raw(spark, folder))
    return quality.schema_tests(stage_hourly(raw), daily_conditions(stage_hourly(raw)))


def local_day(spark: SparkSession, folder: str, as_of: str = base.AS_OF) -> DataFrame:
    """Each place's wall-clock time and date at as_of in its own zone."""
    t = instant(as_of)
    return base.places(spark, folder).select(
        "place_id",
        "name",
        "timezone",
        local_wall_clock(t, F.col("timezone")).alias("local_now"),
        local_date(t, F.col("timezone")).alias("local_today"),
    )


def freshness_by_location(spark: SparkSession, folder: str, as_of: str = base.AS_OF) -> DataFrame:
    """Per-place freshness; a place without rows fails."""
    return quality.freshness_by_location(base.readings(spark, folder), base.places(spark, folder), instant(as_of))


def coverage_by_location(spark: SparkSession, folder: str, as_of: str = base.AS_OF) -> DataFrame:
    """Per-place coverage of the place's own local today."""
    return quality.coverage_by_location(base.recent_mart(spark, folder, as_of), base.places(spark, folder), instant(as_of))


def ranges_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Per-place value-range check over the place's whole raw history."""
    return quality.ranges_by_location(base.raw(spark, folder), base.places(spark, folder))


def completeness_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Per-place partial days and the first three of them."""
    return quality.completeness_by_location(materialise(base.mart(spark, folder)), base.places(spark, folder))


def gate_by_location(spark: SparkSession, folder: str, as_of: str = base.AS_OF) -> DataFrame:
    """Per-place serving gate."""
    days, mart = base.place_days(spark, folder)
    return quality.gate_by_location(days, mart, base.places(spark, folder), instant(as_of))


def quality_report_by_location(spark: SparkSession, folder: str, as_of: str = base.AS_OF) -> DataFrame:
    """The five checks per place, with severity."""
    days, mart = base.place_days(spark, folder)
    return quality.quality_report_by_location(days, mart, base.places(spark, folder), instant(as_of))


def name_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Raw names that match a place only after trimming and case folding."""
    return audits.name_mismatches(base.raw(spark, folder), base.places(spark, folder))


def load_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per load of the readings log: value problems and whether the load is bad."""
    return audits.load_quality(base.readings(spark, folder))


def restatement_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per location and day: how far the newest forecast of each hour moved from the first."""
    return audits.restatement_drift(base.readings(spark, folder))


def zone_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads whose timezone field disagrees with the place's zone."""
    return audits.zone_disagreements(read_table(spark, folder, "payloads"), base.places(spark, folder))


class GateClosed(RuntimeError):
    """Serving was refused: at least one blocking check failed."""


def run_quality_gate(
    spark: SparkSession, folder: str, as_of: str = base.AS_OF, zone: str = weather.DEFAULT_ZONE, strict: bool = False
) -> bool:
    """Print one report line per check and return whether the gate is open.

    The report has one row per check, so bringing its lines to the driver is bounded. With
    strict=True a closed gate raises GateClosed, for schedulers that treat it as a failed run.
    """
    report = quality_checks(spark, folder, as_of, zone)
    outcome = quality.gate(report).first()
    if strict and not outcome.gate_open:
        raise GateClosed(f"serving refused: {outcome.summary}")
    return bool(outcome.gate_open)


def advice_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How far the verdicts known the day before agree with the final ones."""
    return audits.advice_changes(base.readings(spark, folder), base.places(spark, folder))


def gate_history(
    spark: SparkSession, folder: str, first_day: str = base.FIRST_DAY, last_day: str = base.LAST_DAY
) -> DataFrame:
    """Whether each place's gate would have been open at noon UTC of each day, and for how long it had been closed."""
    return history.gate_history(base.readings(spark, folder), base.places(spark, folder), first_day, last_day)
