"""The serving gates of past days, rebuilt from the readings log in one pass.

What a gate knew on a day depends on the newest row of each hour at that time. So each row of the
log gets the span of days on which it was the current one, and a span is a plus where it begins
and a minus where it ends. Sums of these give every day's figures without resolving the log again
for each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief import weather
from daybrief.functions.clock import local_date
from daybrief.operators import quality, rollup
from daybrief.operators.latest import latest_by
from daybrief.session import materialise


def first_seen(ingested_at: Column, report_hour: int) -> Column:
    """The first day whose reporting instant is at or after the ingest."""
    before = F.make_dt_interval(hours=F.lit(report_hour), secs=F.lit(0.000001))
    return F.date_add(F.to_date(ingested_at - before), 1)


def daily_changes(readings: DataFrame, first_day: Column, last_day: Column, report_hour: int) -> DataFrame:
    """By how much each report day changes the impossible and the usable rows of a place's forecast day.

    One row per location_name, valid_date and report_date on which something changed, with the
    newest ingest that day brought.
    """
    seen = F.greatest(first_seen(F.col("ingested_at"), report_hour), first_day)
    known = readings.withColumn("seen", seen).filter(F.col("seen") <= last_day)
    order = [F.col(c).desc() for c in weather.READING_VERSION]
    current = latest_by(known, [*weather.KEY, "seen"], order).select(
        *weather.KEY,
        "seen",
        "ingested_at",
        quality.range_violation().cast("int").alias("bad"),
        F.coalesce(rollup.plausible(), F.lit(False)).cast("int").alias("usable"),
    )
    replaced = F.lead("seen").over(Window.partitionBy(*weather.KEY).orderBy("seen"))

    def change(day: Column, sign: int, ingested_at: Column) -> Column:
        return F.struct(
            day.alias("report_date"),
            (F.col("bad") * sign).alias("bad"),
            (F.col("usable") * sign).alias("usable"),
            ingested_at.alias("ingested_at"),
        )

    changes = F.array(
        change(F.col("seen"), 1, F.col("ingested_at")),
        change(F.col("replaced"), -1, F.lit(None).cast("timestamp_ntz")),
    )
    return (
        current.withColumn("replaced", replaced)
        .select("location_name", F.to_date("valid_at").alias("valid_date"), F.inline(changes))
        .filter(F.col("report_date").isNotNull())
        .groupBy("location_name", "valid_date", "report_date")
        .agg(F.sum("bad").alias("bad"), F.sum("usable").alias("usable"), F.max("ingested_at").alias("ingested_at"))
    )


def gate_history(readings: DataFrame, places: DataFrame, first_day: str, last_day: str, report_hour: int = 12) -> DataFrame:
    """For every place and day, the gate as it stood at the day's reporting instant (hour in UTC).

    A day is judged by the rows ingested until then alone, so later rows never change it.
    closed_days counts the days in a row, up to this one, on which the gate was closed.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    changes = materialise(daily_changes(readings, first, last, report_hour))
    at = F.col("report_date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(report_hour))
    days = (
        places.select("place_id", "name", "timezone", F.explode(F.sequence(first, last)).alias("report_date"))
        .withColumn("at", at)
        .withColumn("today", local_date(F.col("at"), F.col("timezone")))
    )
    by_place = changes.groupBy(F.col("location_name").alias("name"), "report_date").agg(
        F.sum("bad").alias("bad"), F.max("ingested_at").alias("ingested_at")
    )
    for_today = changes.select(
        F.col("location_name").alias("name"), F.col("valid_date").alias("today"), F.col("report_date").alias("changed"), "usable"
    )
    usable = (
        days.join(for_today, ["name", "today"])
        .filter(F.col("changed") <= F.col("report_date"))
        .groupBy("place_id", "report_date")
        .agg(F.sum("usable").alias("usable"))
    )
    so_far = Window.partitionBy("place_id").orderBy("report_date")
    fresh = quality.is_fresh(F.max("ingested_at").over(so_far), F.col("at"))
    in_range = F.coalesce(F.sum("bad").over(so_far), F.lit(0)) == 0
    judged = (
        days.join(by_place, ["name", "report_date"], "left")
        .join(usable, ["place_id", "report_date"], "left")
        .withColumns({"fresh": fresh, "covered": F.coalesce(F.col("usable") > 0, F.lit(False)), "in_range": in_range})
        .withColumn("gate_open", F.col("fresh") & F.col("covered") & F.col("in_range"))
    )
    last_open = F.max(F.when(F.col("gate_open"), F.col("report_date"))).over(so_far)
    flags = [("freshness", F.col("fresh")), ("today_present", F.col("covered")), ("value_ranges", F.col("in_range"))]
    closed = F.date_diff("report_date", F.coalesce(last_open, F.date_sub(first, 1)))
    return judged.select(
        "place_id", "name", "report_date", "fresh", "covered", "in_range", "gate_open",
        quality.failed_names(flags).alias("failed"),
        closed.cast("bigint").alias("closed_days"),
    )
