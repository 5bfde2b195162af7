"""Clocks. Forecast hours are local wall-clock values and are never shifted; every other
timestamp is naive UTC. Time zones come from the places table, never from the session."""

from __future__ import annotations

import datetime as dt
import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_SECOND = 1_000_000


def instant(value: str | dt.datetime | Column) -> Column:
    """A naive-UTC timestamp_ntz literal, from 'YYYY-MM-DD HH:MM:SS' text or a datetime."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


#: Ids that the JVM takes for zones though they name none.
OFFSET_PATTERN = r"^(Z|UT|(UTC|GMT|UT)?[+-].*)$"
#: Zone names that the JVM's rules leave out, with the zone each is a link to.
LINKED_ZONES = {"EST": "America/Panama", "MST": "America/Phoenix", "HST": "Pacific/Honolulu", "ROC": "Asia/Taipei"}


def known_zone(zone: Column | str) -> Column:
    """The zone name (or the one it is a link to) when it is a known zone id, else null.

    A column is checked on the JVM against the same zone rules that convert it (the check is a
    reflective call, which Spark treats as non-deterministic, so use it in projections rather
    than inside aggregates). A literal name is checked once, when the plan is built.
    """
    if isinstance(zone, str):
        try:
            zoneinfo.ZoneInfo(zone)
        except (zoneinfo.ZoneInfoNotFoundError, ValueError):
            return F.lit(None).cast("string")
        return F.lit(LINKED_ZONES.get(zone, zone))
    linked = F.lit(None).cast("string")
    for name, target in LINKED_ZONES.items():
        linked = F.when(zone == name, target).otherwise(linked)
    known = F.call_function("try_reflect", F.lit("java.time.ZoneId"), F.lit("of"), zone).isNotNull()
    return F.coalesce(linked, F.when(~zone.rlike(OFFSET_PATTERN) & known, zone))


def local_wall_clock(utc: Column, zone: Column | str) -> Column:
    """The wall-clock time in zone at a naive-UTC instant; null for a null or unknown zone."""
    checked = known_zone(zone)
    return F.when(checked.isNotNull(), F.convert_timezone(F.lit("UTC"), checked, utc))


def local_date(utc: Column, zone: Column | str) -> Column:
    """The calendar date in zone at a naive-UTC instant; null for a null or unknown zone."""
    return F.to_date(local_wall_clock(utc, zone))


def micros_between(start: Column, end: Column) -> Column:
    """end - start in microseconds."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """end - start in hours, as a double."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """end - start in whole seconds, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(float(MICROS_PER_SECOND))).cast("bigint")


def strict_hour(text: Column, pattern: str) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM' local wall-clock text to timestamp_ntz; null unless the text has
    exactly that shape and names a real date and time."""

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    parsed = F.call_function(
        "try_make_timestamp_ntz", part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), F.lit(0)
    )
    return F.when(text.rlike(pattern), parsed)
