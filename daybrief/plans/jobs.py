"""Jobs that write stored tables: audited load, replay, mart refresh and the daily run.

Each job takes a Workspace (the folder of one deployment's stored tables). The plans in
``daybrief.plans.ingest`` give every job a fresh workspace under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daybrief import weather
from daybrief.functions.metrics import observed
from daybrief.operators import flatten, merge, rollup, runs
from daybrief.operators.latest import latest_by
from daybrief.session import new_workspace
from daybrief.sources import payloads as payload_source
from daybrief.sources import store
from daybrief.sources.store import MART_SCHEMA, RAW_SCHEMA, Workspace

log = logging.getLogger(__name__)

def load_order() -> list[Column]:
    """Loads apply in fetched_at, then payload_id order; within a payload the higher position wins."""
    return [F.col("fetched_at").desc(), F.col("payload_id").desc(), F.col("position").desc()]
STAGING_VIEW = "stg_weather_hourly"


@dataclass
class LoadResult:
    raw: DataFrame
    batch_rows: int
    archived: int


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    return store.read_stored(spark, path, RAW_SCHEMA).select(*weather.RAW_COLUMNS)


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    return store.read_stored(spark, path, MART_SCHEMA).select(*weather.MART_COLUMNS)


def resolved_rows(validated: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Hourly rows of loadable payloads, one per key: the last load in (fetched_at, payload_id)
    order that has the key, at its highest position. Copies of a payload tie and give one row.
    The rows are settled, ready to be written. n_rows is the number of hours held, if known."""
    flat = flatten.flatten(validated, keep=("payload_id", "run_id", "location_name", "fetched_at"))
    return latest_by(store.settle(flat, "valid_at", n_rows), [*store.SETTLED, *weather.KEY], load_order())


def as_raw(rows: DataFrame, ingested_at: Column, *more: str) -> DataFrame:
    return rows.select(
        "location_name",
        "valid_at",
        *weather.MEASURES,
        ingested_at.alias("ingested_at"),
        F.col("run_id").alias("source_run_id"),
        *more,
    )


def run_load_times(validated: DataFrame) -> DataFrame:
    """run_id → run_loaded_at, the time the run's last fetch finished: the run's one load time.

    One row per run, stored so that its size is known: a small table is then broadcast onto the
    hourly rows, which stay where they are.
    """
    times = validated.groupBy("run_id").agg(F.max("fetched_at").alias("run_loaded_at"))
    path = new_workspace(validated.sparkSession, "load-times")
    times.write.parquet(path)
    return validated.sparkSession.read.schema(times.schema).parquet(path)


def record_failed(spark: SparkSession, ws: Workspace, failed: DataFrame) -> None:
    """Append failed payloads to the quarantine, each payload once however often it is loaded."""
    columns = flatten.QUARANTINE_SCHEMA.fieldNames()
    spark.createDataFrame([], flatten.QUARANTINE_SCHEMA).write.mode("append").parquet(ws.quarantine)
    known = spark.read.schema(flatten.QUARANTINE_SCHEMA).parquet(ws.quarantine).select("payload_id")
    new = failed.dropDuplicates(["payload_id"]).join(known, "payload_id", "left_anti")
    new.select(*columns).write.mode("append").parquet(ws.quarantine)


def write_merged(target: DataFrame, batch: DataFrame, path: str) -> int:
    """Merge a batch into the target by key, write the result and report how many batch rows went in."""
    seen = Observation("merged")
    store.write_full(store.with_partitions(merge.upsert(target, batch, seen), "valid_at"), path)
    return _merged_rows(seen)


def write_restated(log_or_raw: DataFrame, batch: DataFrame, path: str) -> int:
    """Like write_merged, onto the newest rows of a readings log."""
    seen = Observation("merged")
    n_rows = log_or_raw.count() + batch.count()
    store.write_full(merge.restate(log_or_raw, batch, seen, n_rows), path, settled=True)
    return _merged_rows(seen)


def _merged_rows(seen: Observation) -> int:
    rows = observed(seen, "batch_rows")
    log.info("merged %d batch rows", rows)
    return rows


def ingest(spark: SparkSession, ws: Workspace, target: DataFrame, payloads: DataFrame, raw_path: str | None = None) -> LoadResult:
    """Audited load of payloads on top of target, written to the workspace.

    target is a raw table or a readings log, of which the newest row per key counts.

    Archive every distinct body, parse against the fixed schema, quarantine failed payloads,
    check the write contract of the resolved batch and block offending loads, upsert by key,
    write the raw table, and record one ledger outcome per run.
    """
    raw_path = raw_path or ws.raw
    archived = payload_source.archive(spark, payloads, ws.archive)
    validated = flatten.validate(payloads, distinct=False).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        record_failed(spark, ws, flatten.quarantine(validated))
        rows = resolved_rows(validated, flatten.count_hours(validated)).join(run_load_times(validated), "run_id")
        # Kept in place by day, so that the contract is checked without another shuffle.
        batch = as_raw(rows, F.col("run_loaded_at"), *store.SETTLED).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            allowed = merge.block_violating_loads(batch, merge.contract_violations(batch))
            batch_rows = write_restated(target, allowed, raw_path)
        finally:
            batch.unpersist()
        outcomes = runs.run_outcomes(validated, flatten.flatten(validated))
        runs.outcome_events(outcomes).write.mode("append").parquet(ws.ledger)
    finally:
        validated.unpersist()
    log.info("archived %d payloads", archived)
    return LoadResult(read_raw(spark, raw_path), batch_rows, archived)


def replay(archived: DataFrame) -> DataFrame:
    """Raw table rebuilt from archived payloads loaded into an empty table in fetch order,
    ingested_at = the payload's fetch time."""
    return as_raw(resolved_rows(flatten.validate(archived, distinct=False)), F.col("fetched_at"))


def replay_archive(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Read the archive with its fixed schema, rebuild the raw table and write it."""
    rebuilt = replay(payload_source.read_archive(spark, ws.archive))
    store.write_full(store.with_partitions(rebuilt, "valid_at"), ws.raw, settled=True)
    return read_raw(spark, ws.raw)


def refresh_marts(spark: SparkSession, ws: Workspace, raw: DataFrame) -> tuple[DataFrame, int]:
    """Stage the raw rows as a view and replace the mart; returns the mart and its row count.

    The returned mart reads the stored table, so it is valid until the table is next replaced.
    """
    rollup.stage_hourly(raw).createOrReplaceTempView(STAGING_VIEW)
    mart = rollup.daily_conditions(spark.table(STAGING_VIEW))
    seen = Observation("mart")
    counted = mart.observe(seen, F.count(F.lit(1)).alias("rows"))
    store.write_full(store.with_partitions(counted, "valid_date"), ws.mart)
    rows = observed(seen, "rows")
    log.info("daily_conditions: %d rows written", rows)
    return read_mart(spark, ws.mart), rows


def touched_days(batch: DataFrame) -> DataFrame:
    """(location_name, valid_date) of every batch row."""
    return batch.select("location_name", F.to_date("valid_at").alias("valid_date")).distinct()


def mart_actions(scope_rows: DataFrame, old_rows: DataFrame, touched: DataFrame) -> DataFrame:
    """upsert / delete actions for touched days from their readings before and after a batch.

    scope_rows and old_rows hold only rows of touched days; a mart day depends on its own rows
    alone, so this is exact.
    """
    new = rollup.daily_conditions(rollup.stage_hourly(scope_rows))
    old = rollup.daily_conditions(rollup.stage_hourly(old_rows)).select(*weather.MART_KEY, F.lit(True).alias("_old"))
    new_flagged = new.withColumn("_new", F.lit(True))
    joined = touched.join(new_flagged, weather.MART_KEY, "left").join(old, weather.MART_KEY, "left")
    kept = joined.filter(F.col("_new").isNotNull() | F.col("_old").isNotNull())
    action = F.when(F.col("_new").isNotNull(), "upsert").otherwise("delete")
    values = [c for c in weather.MART_COLUMNS if c not in weather.MART_KEY]
    return kept.select(action.alias("action"), *weather.MART_KEY, *values)


def apply_mart_actions(spark: SparkSession, ws: Workspace, actions: DataFrame, tag: str) -> None:
    """Rewrite the touched days of the stored mart: upserts replace rows, deletes remove them."""
    acts = store.with_partitions(actions, "valid_date")
    parts = acts.select(*store.PARTITIONS).distinct()
    old = store.read_partitions(spark, ws.mart, MART_SCHEMA, parts)
    keys = acts.select(*weather.MART_KEY)
    kept = old.join(keys, weather.MART_KEY, "left_anti")
    ups = acts.filter(F.col("action") == "upsert").drop("action")
    content = kept.unionByName(ups)
    store.rewrite_partitions(spark, content, parts, ws.mart, tag, MART_SCHEMA)


def record_report(report: DataFrame, ws: Workspace) -> None:
    report.write.mode("append").parquet(ws.report)
