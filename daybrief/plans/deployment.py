"""Jobs of a lasting deployment: fetch and load forecasts, load runs all or nothing, fill gaps, run daily.

Each job works on the stored tables of a Workspace and records its runs in the ledger there.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief import weather
from daybrief.functions.clock import instant
from daybrief.operators import flatten, merge, runs, serving
from daybrief.plans import base, jobs
from daybrief.session import materialise, new_workspace
from daybrief.sources import fanout, store
from daybrief.sources import payloads as payload_source
from daybrief.sources.store import MART_SCHEMA, RAW_SCHEMA, Workspace
from daybrief.sources.tables import read_table
from daybrief.streaming import state

log = logging.getLogger(__name__)

SAMPLE_RUN = "weather-20260413T120000-0a1b2c"
SAMPLE_DAYS = ("2026-04-11 12:00:00", "2026-04-12 12:00:00", "2026-04-13 12:00:00")


# ---- the ledger ------------------------------------------------------------------------------


def new_run_id(started_at: dt.datetime, source: str = weather.SOURCE) -> str:
    """A run id that names its source and start and is never given twice."""
    return f"{source}-{started_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"


@dataclass
class RunResult:
    """What a run reports: rows written, and a message if part of it failed."""

    rows: int = 0
    message: str | None = None


@contextmanager
def recorded_run(spark: SparkSession, ws: Workspace, run_id: str, started_at: dt.datetime) -> Iterator[RunResult]:
    """Put the run's start into the ledger, and its finish however it ends; errors go on to the caller."""
    began, result = time.monotonic(), RunResult()

    def record(kind: str, status: str, rows: int, message: str | None) -> None:
        ended_at = started_at + dt.timedelta(seconds=time.monotonic() - began)
        outcome = spark.createDataFrame(
            [(run_id, weather.SOURCE, started_at, ended_at, status, rows, message and message[: weather.MESSAGE_LIMIT])],
            "run_id string, source string, started_at timestamp_ntz, finished_at timestamp_ntz, status string, "
            "rows_written bigint, message string",
        )
        runs.outcome_events(outcome).filter(F.col("kind") == kind).write.mode("append").parquet(ws.ledger)

    record("start", "running", 0, None)
    try:
        yield result
    except Exception as error:
        record("finish", "failed", 0, f"{type(error).__name__}: {error}")
        raise
    record("finish", "failed" if result.message else "success", result.rows, result.message)


def ledger(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The current state of every run of the deployment."""
    spark.createDataFrame([], runs.EVENT_SCHEMA).write.mode("append").parquet(ws.ledger)
    return runs.run_ledger(spark.read.schema(runs.EVENT_SCHEMA).parquet(ws.ledger))


# ---- fetching --------------------------------------------------------------------------------


def fetch_once(
    spark: SparkSession, ws: Workspace, places: DataFrame, ask: Callable[[DataFrame], DataFrame], run_id: str, at: dt.datetime
) -> DataFrame:
    """Ask for every place with coordinates and store what comes back before anything reads it.

    A query over the answers would otherwise call the service again. The answers of a run are
    written to a folder of its own, which must not exist yet.
    """
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    asked = ask(places.filter(located)).select("place_id", "location_name", "body", "error")
    unasked = places.filter(~located).select(
        "place_id",
        F.col("name").alias("location_name"),
        F.lit(None).cast("string").alias("body"),
        F.lit("the place has no coordinates").alias("error"),
    )
    answers = asked.unionByName(unasked).select(
        F.xxhash64(F.lit(run_id), "place_id").alias("payload_id"),
        F.lit(run_id).alias("run_id"),
        F.lit(weather.SOURCE).alias("source"),
        instant(at).alias("fetched_at"),
        "*",
    )
    path = f"{ws.path('answers')}/{run_id}"
    answers.write.parquet(path)
    return spark.read.schema(answers.schema).parquet(path)


def fetch_and_load(
    spark: SparkSession,
    ws: Workspace,
    target: DataFrame,
    places: DataFrame,
    ask: Callable[[DataFrame], DataFrame],
    run_id: str,
    at: dt.datetime,
) -> DataFrame:
    """Fetch a forecast for every place, archive the answers and merge them into target as one run.

    ``ask`` turns places into (place_id, location_name, body, error), for example
    ``fanout.fetch_payloads`` with a transport. A place that fails, by error or by an answer that can't be
    loaded, is listed with the reason in the table ``fetch_failures`` and stops no other place;
    the run then counts as failed in the ledger, with the rows it wrote.
    """
    with recorded_run(spark, ws, run_id, at) as run:
        answers = fetch_once(spark, ws, places, ask, run_id, at)
        answered = answers.filter(F.col("body").isNotNull())
        payload_source.archive(spark, answered, ws.archive)
        validated = flatten.validate(answered, distinct=False).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            unread = payload_source.keep_where(validated, F.col("reason").isNotNull())
            silent = answers.filter(F.col("body").isNull())
            reason = F.coalesce("error", F.lit("the service sent no answer")).alias("reason")
            place = ["run_id", "place_id", "location_name"]
            failures = unread.select(*place, "reason").unionByName(silent.select(*place, reason))
            failures.write.mode("append").parquet(ws.path("fetch_failures"))
            batch = materialise(jobs.as_raw(jobs.resolved_rows(validated), instant(at)))
        finally:
            validated.unpersist()
        run.rows = jobs.write_merged(target, batch, ws.raw)
        failed = fetch_failures(spark, ws).filter(F.col("run_id") == run_id)
        first = failed.agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("location_name", "reason")).alias("f")).first()
        if first.n:
            run.message = f"{first.n} place(s) failed; first: {first.f.location_name}: {first.f.reason}"
    return jobs.read_raw(spark, ws.raw)


def fetch_failures(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Places that gave no forecast, per run, with the reason."""
    schema = "run_id string, place_id bigint, location_name string, reason string"
    return spark.read.schema(schema).parquet(ws.path("fetch_failures"))


def fetch_load(spark: SparkSession, folder: str, as_of: str = base.AS_OF, run_id: str = SAMPLE_RUN) -> DataFrame:
    """Load a new forecast for every place on top of the current raw table.

    Without a network, each place's newest archived document answers for the service.
    """
    ws, archived = Workspace(new_workspace(spark, "fetch")), read_table(spark, folder, "payloads")
    return fetch_and_load(
        spark, ws, base.raw(spark, folder), base.places(spark, folder),
        lambda places: fanout.replay_payloads(places, archived), run_id, dt.datetime.fromisoformat(as_of),
    )


# ---- all or nothing --------------------------------------------------------------------------


class LoadsRefused(RuntimeError):
    """Some runs were not loaded; the others were."""

    def __init__(self, count: int, run_id: str, message: str):
        super().__init__(f"{count} load(s) refused; first: {run_id}: {message}")
        self.count = count


def load_verdicts(validated: DataFrame) -> DataFrame:
    """One row per run: failed if any document can't be loaded or two of its rows share place and hour."""
    flat = flatten.flatten(validated)
    row = F.struct("payload_id", "position")
    repeated = (
        flat.groupBy("run_id", *weather.KEY)
        .agg(F.min(row).alias("first"), F.max(row).alias("last"))
        .filter(F.col("first") != F.col("last"))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("n_repeated"), F.min(F.struct(*weather.KEY)).alias("hour"))
    )
    hour = F.format_string(
        "%d hour(s) held more than once; first: %s %s", "n_repeated", "hour.location_name", F.col("hour.valid_at").cast("string")
    )
    message = F.coalesce("message", F.when(F.col("n_repeated") > 0, F.substring(hour, 1, weather.MESSAGE_LIMIT)))
    return (
        runs.run_outcomes(validated, flat)
        .join(repeated, "run_id", "left")
        .withColumn("message", message)
        .withColumn("status", F.when(F.col("message").isNull(), "success").otherwise("failed"))
        .withColumn("rows_written", F.when(F.col("message").isNull(), F.col("rows_written")).otherwise(F.lit(0)))
    )


def load_strictly(spark: SparkSession, ws: Workspace, target: DataFrame, payloads: DataFrame) -> None:
    """Merge the payloads of each run into target, or none of them; then raise if any run was refused.

    Every run is judged before a row is written. All payloads are archived and all runs recorded,
    also those refused. The result is the stored raw table.
    """
    payload_source.archive(spark, payloads, ws.archive)
    validated = flatten.validate(payloads, distinct=False).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        verdicts = materialise(load_verdicts(validated))
        good = verdicts.filter(F.col("status") == "success").select("run_id")
        rows = jobs.resolved_rows(validated.join(good, "run_id", "left_semi"))
        batch = materialise(jobs.as_raw(rows, F.col("fetched_at")))
    finally:
        validated.unpersist()
    jobs.write_merged(target, batch, ws.raw)
    runs.outcome_events(verdicts).write.mode("append").parquet(ws.ledger)
    refused = verdicts.filter(F.col("status") == "failed")
    first = refused.agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("run_id", "message")).alias("f")).first()
    if first.n:
        raise LoadsRefused(first.n, first.f.run_id, first.f.message)


def strict_load(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after loading every archived run all or nothing into an empty table."""
    ws, empty = Workspace(new_workspace(spark, "strict")), spark.createDataFrame([], RAW_SCHEMA)
    try:
        load_strictly(spark, ws, empty, read_table(spark, folder, "payloads"))
    except LoadsRefused as refused:
        log.warning("%s", refused)
    return jobs.read_raw(spark, ws.raw)


# ---- filling gaps ----------------------------------------------------------------------------


def fill_gaps(spark: SparkSession, ws: Workspace, archived: DataFrame, tag: str = "gaps") -> int:
    """Add the archived hours that the stored raw table lacks, and refresh the mart of their days.

    An hour that the table holds is never replaced, whatever its values, so the new rows are
    appended and no stored row is written again. Returns the number of rows added.
    """
    held = jobs.read_raw(spark, ws.raw).select(*weather.KEY)
    added = materialise(store.with_partitions(jobs.replay(archived).join(held, weather.KEY, "left_anti"), "valid_at"))
    rows = added.count()
    if rows:
        added.hint("rebalance", *store.PARTITIONS).write.mode("append").partitionBy(*store.PARTITIONS).parquet(ws.raw)
        state.update_mart(spark, ws, state.touched_days(added), tag)
    return rows


def backfill_gaps(spark: SparkSession, folder: str, first_day: str = base.FIRST_DAY, last_day: str = base.LAST_DAY) -> DataFrame:
    """Every missing or partial day of every place, before and after filling it from the archive."""
    ws = Workspace(new_workspace(spark, "backfill"))
    log = base.readings(spark, folder)
    store.write_full(merge.restate(log, log.limit(0), n_rows=log.count()), ws.raw, settled=True)
    jobs.refresh_marts(spark, ws, jobs.read_raw(spark, ws.raw))

    def hours(name: str) -> DataFrame:
        mart = jobs.read_mart(spark, ws.mart)
        return mart.select(F.col("location_name").alias("name"), "valid_date", F.col("hours_observed").alias(name))

    before = materialise(hours("hours_before"))
    fill_gaps(spark, ws, read_table(spark, folder, "payloads"))
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    calendar = base.places(spark, folder).select("place_id", "name", F.explode(days).alias("valid_date"))
    enough = F.col("hours_after") >= weather.MIN_HOURS_PER_DAY
    return (
        calendar.join(before, ["name", "valid_date"], "left")
        .join(hours("hours_after"), ["name", "valid_date"], "left")
        .fillna(0, ["hours_before", "hours_after"])
        .filter(F.col("hours_before") < weather.MIN_HOURS_PER_DAY)
        .select("place_id", "name", "valid_date", "hours_before", "hours_after", enough.alias("complete"))
    )


# ---- the daily job ---------------------------------------------------------------------------


def pending_payloads(spark: SparkSession, ws: Workspace, payloads: DataFrame, at: dt.datetime) -> DataFrame:
    """Payloads fetched by ``at`` that no earlier run loaded.

    Ids are compared first, without reading any document; the documents are then read for the
    new ids alone.
    """
    path = ws.path("loaded_payloads")
    spark.createDataFrame([], "payload_id bigint").write.mode("append").parquet(path)
    loaded = spark.read.schema("payload_id bigint").parquet(path)
    due = payloads.filter(F.col("fetched_at") <= instant(at))
    new = materialise(due.select("payload_id").distinct().join(loaded, "payload_id", "left_anti"))
    return due.join(new, "payload_id", "left_semi")


def run_day(spark: SparkSession, ws: Workspace, payloads: DataFrame, places: DataFrame, at: dt.datetime) -> DataFrame:
    """One run of the daily job: load what is new, refresh the days it touches, judge, and serve every place.

    Raw table, mart, archive and ledger last from run to run. The pages of a run are stored, and
    repeating a finished run returns them without doing anything. A run that broke off is done
    again: its rows carry their version, so loading them twice changes nothing.
    """
    run_id = f"daily-{at:%Y%m%dT%H%M%S}"
    pages = f"{ws.path('morning_pages')}/{run_id}"
    done = ledger(spark, ws).filter((F.col("run_id") == run_id) & (F.col("status") == "success"))
    if not done.isEmpty():
        return spark.read.parquet(pages)
    with recorded_run(spark, ws, run_id, at) as run:
        store.create_table(spark, ws.raw, state.STREAM_RAW_SCHEMA)
        store.create_table(spark, ws.mart, MART_SCHEMA)
        store.create_table(spark, ws.path("day_figures"), state.DAY_FIGURES_SCHEMA)
        batch = pending_payloads(spark, ws, payloads, at)
        payload_source.archive(spark, batch, ws.archive)
        validated = flatten.validate(batch, distinct=False).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            jobs.record_failed(spark, ws, flatten.quarantine(validated))
            rows = materialise(state.newest(state.payload_rows(validated), flatten.count_hours(validated)))
            ids = validated.select("payload_id").distinct()
            run.rows = rows.count()
            if run.rows:
                state.merge_raw(spark, ws, rows, run_id)
                touched = materialise(state.touched_days(rows))
                state.update_mart(spark, ws, touched, run_id)
                state.update_day_figures(spark, ws, touched, run_id)
            ids.write.mode("append").parquet(ws.path("loaded_payloads"))
        finally:
            validated.unpersist()
        gates = materialise(state.gate_rows(spark, ws, places, instant(at)))
        served = serving.place_pages(places, jobs.read_mart(spark, ws.mart), gates, instant(at))
        served.select(instant(at).alias("run_at"), "*").write.mode("overwrite").parquet(pages)
    return spark.read.parquet(pages)


def daily_deployment(spark: SparkSession, folder: str, instants: tuple[str, ...] = SAMPLE_DAYS) -> DataFrame:
    """Every place's morning page as served by each of several daily runs over one lasting store."""
    ws = Workspace(new_workspace(spark, "deployment"))
    payloads, places = read_table(spark, folder, "payloads"), base.places(spark, folder)
    first, *others = [run_day(spark, ws, payloads, places, dt.datetime.fromisoformat(at)) for at in instants]
    for pages in others:
        first = first.unionByName(pages)
    return first
