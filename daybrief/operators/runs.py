"""The ingestion run ledger: start and finish events folded into one current row per run.

Each run's state is a function of two order-independent maxima: its latest start and its latest
finish. A finish counts when it is at or after the latest start, so the latest finish counts if
any does. The fold is one grouped aggregate with partial aggregation, and the same maxima are
what a streaming fold keeps as state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybrief import weather
from daybrief.functions.clock import MICROS_PER_HOUR, micros_between

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("event_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.IntegerType()),
        T.StructField("message", T.StringType()),
    ]
)

LEDGER_COLUMNS = ["run_id", "source", "started_at", "finished_at", "status", "rows_written", "message"]


def event_maxima(events: DataFrame) -> DataFrame:
    """Per run: the latest start and the latest finish, ties to the greater event_id."""
    start = F.struct("event_at", "event_id", "source")
    finish = F.struct("event_at", "event_id", "status", "rows_written", "message")
    return events.groupBy("run_id").agg(
        F.max(F.when(F.col("kind") == "start", start)).alias("last_start"),
        F.max(F.when(F.col("kind") == "finish", finish)).alias("last_finish"),
    )


def ledger_from_maxima(maxima: DataFrame) -> DataFrame:
    """One row per run with a start; runs only ever finished are ignored."""
    s, f = F.col("last_start"), F.col("last_finish")
    counts = f.isNotNull() & (f["event_at"] >= s["event_at"])

    def finished(c: Column) -> Column:
        return F.when(counts, c)

    return maxima.filter(s.isNotNull()).select(
        "run_id",
        s["source"].alias("source"),
        s["event_at"].alias("started_at"),
        finished(f["event_at"]).alias("finished_at"),
        F.when(counts, f["status"]).otherwise(F.lit("running")).alias("status"),
        finished(f["rows_written"]).alias("rows_written"),
        finished(F.substring(f["message"], 1, weather.MESSAGE_LIMIT)).alias("message"),
    )


def run_ledger(events: DataFrame) -> DataFrame:
    """The current state of every started run."""
    return ledger_from_maxima(event_maxima(events))


def latest_run(ledger: DataFrame) -> DataFrame:
    """Per source, the run with the greatest started_at, ties to the greater run_id."""
    best = F.max(F.struct("started_at", "run_id", *[c for c in LEDGER_COLUMNS if c not in ("started_at", "run_id", "source")]))
    return ledger.groupBy("source").agg(best.alias("r")).select(
        F.col("r.run_id"), "source", *[F.col(f"r.{c}") for c in LEDGER_COLUMNS if c not in ("run_id", "source")]
    )


def daily_health(ledger: DataFrame) -> DataFrame:
    """Per source and day: runs by status, rows, durations, the last success so far and whether it is stale.

    Days run from the source's first start to its last, also those without a run. A run counts on
    the day it started; a success is known from the day it finished. A source is stale when its
    last success lies a day or more before the end of the day, or when it has none.
    """
    success = F.col("status") == "success"
    lasted = F.when(F.col("status").isin("success", "failed"), micros_between(F.col("started_at"), F.col("finished_at")))
    started = F.to_date("started_at")
    days = ledger.groupBy("source").agg(F.min(started).alias("first"), F.max(started).alias("last")).select(
        "source", F.explode(F.sequence("first", "last")).alias("run_date"), F.lit(True).alias("listed")
    )
    by_start = ledger.groupBy("source", started.alias("run_date")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("success", "failed", "running")],
        F.sum(F.when(success, F.col("rows_written"))).alias("rows_written"),
        (F.avg(lasted) / 1e6).alias("avg_duration_s"),
        (F.max(lasted) / 1e6).alias("max_duration_s"),
    )
    by_finish = ledger.filter(success).groupBy("source", F.to_date("finished_at").alias("run_date")).agg(
        F.max("finished_at").alias("success_at")
    )
    counts = ["n_runs", "n_success", "n_failed", "n_running", "rows_written"]
    merged = (
        days.unionByName(by_start, allowMissingColumns=True)
        .unionByName(by_finish, allowMissingColumns=True)
        .groupBy("source", "run_date")
        .agg(
            F.max("listed").alias("listed"),
            *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
            *[F.max(c).alias(c) for c in ("avg_duration_s", "max_duration_s", "success_at")],
        )
    )
    so_far = Window.partitionBy("source").orderBy("run_date")
    known = merged.withColumn("last_success_at", F.max("success_at").over(so_far)).filter("listed")
    age = micros_between(F.col("last_success_at"), F.date_add("run_date", 1).cast("timestamp_ntz"))
    return known.select(
        "source", "run_date", *counts, "avg_duration_s", "max_duration_s", "last_success_at",
        F.coalesce(age >= 24 * MICROS_PER_HOUR, F.lit(True)).alias("stale"),
    )


def run_outcomes(validated: DataFrame, flattened: DataFrame) -> DataFrame:
    """Outcome per payload run: payloads, failed payloads, rows written, status and message.

    Copies of a payload may be present in both inputs: payloads are de-duplicated on their small
    per-payload projection, and rows are counted as distinct positions.
    """
    per_payload = flattened.groupBy("payload_id").agg(F.count_distinct("position").alias("rows"))
    p = (
        validated.select("payload_id", "run_id", "fetched_at", "reason", "bad_value")
        .dropDuplicates(["payload_id"])
        .join(per_payload, "payload_id", "left")
    )
    failed = F.col("reason").isNotNull()
    first_failure = F.min(F.when(failed, F.struct("payload_id", "reason", "bad_value")))
    agg = p.groupBy("run_id").agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("finished_at"),
        F.count(F.lit(1)).alias("n_payloads"),
        F.count_if(failed).alias("n_failed"),
        F.coalesce(F.sum(F.when(~failed, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_written"),
        first_failure.alias("first_failure"),
    )
    ff = F.col("first_failure")
    message = F.format_string(
        "%d of %d payload(s) failed; first: payload %d %s %s",
        F.col("n_failed"),
        F.col("n_payloads"),
        ff["payload_id"],
        ff["reason"],
        F.coalesce(F.to_json(F.array(ff["bad_value"])), F.lit("")),
    )
    status = F.when(F.col("n_failed") > 0, "failed").otherwise("success")
    return agg.select(
        "run_id",
        F.lit(weather.SOURCE).alias("source"),
        "started_at",
        "n_payloads",
        "n_failed",
        "rows_written",
        status.alias("status"),
        F.when(F.col("n_failed") > 0, F.substring(message, 1, weather.MESSAGE_LIMIT)).alias("message"),
        "finished_at",
    )


def outcome_events(outcomes: DataFrame) -> DataFrame:
    """Ledger start and finish events of run outcomes, with deterministic event ids so that
    recording the same outcome twice adds copies that the fold counts once."""
    start = outcomes.select(
        F.xxhash64("run_id", F.lit("start")).alias("event_id"),
        "run_id",
        "source",
        F.lit("start").alias("kind"),
        F.col("started_at").alias("event_at"),
        F.lit("running").alias("status"),
        F.lit(None).cast("int").alias("rows_written"),
        F.lit(None).cast("string").alias("message"),
    )
    finish = outcomes.select(
        F.xxhash64("run_id", F.lit("finish")).alias("event_id"),
        "run_id",
        "source",
        F.lit("finish").alias("kind"),
        F.col("finished_at").alias("event_at"),
        "status",
        F.col("rows_written").cast("int").alias("rows_written"),
        "message",
    )
    return start.unionByName(finish)
