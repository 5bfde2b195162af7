"""Streaming jobs. Each micro-batch is merged into stored tables with ``foreachBatch``; progress
is kept in a checkpoint, and every merge is a max by version or a rewrite of whole partitions,
so a micro-batch replayed after a restart leaves the tables as they were."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from daybrief import weather
from daybrief.operators import flatten, runs
from daybrief.plans.jobs import record_failed
from daybrief.session import materialise
from daybrief.sources import store
from daybrief.sources.store import MART_SCHEMA, Workspace
from daybrief.streaming import state

AVAILABLE_NOW = {"availableNow": True}
LEDGER_PARTITIONS = ["key_bucket"]


def readings_job(
    spark: SparkSession,
    readings: DataFrame,
    ws: Workspace,
    checkpoint: str,
    with_mart: bool = False,
    places: DataFrame | None = None,
    as_of: Column | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the raw table (and optionally the mart and per-place gates) current from a stream of
    restated readings. A late row with an older version never overwrites a newer one."""
    store.create_table(spark, ws.raw, state.STREAM_RAW_SCHEMA)
    store.create_table(spark, ws.mart, MART_SCHEMA)
    if places is not None:
        state.init_gates(spark, ws, places, as_of)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.withColumn("version", state.reading_version())
        tag = f"b{batch_id}"
        state.merge_raw(session, ws, rows, tag)
        if with_mart or places is not None:
            touched = materialise(state.touched_days(rows))
            state.update_mart(session, ws, touched, tag)
        if places is not None:
            state.update_day_figures(session, ws, touched, tag)
            state.update_gates(session, ws, places, touched.select("location_name").distinct(), as_of, tag)

    return (
        readings.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def ledger_job(
    spark: SparkSession, events: DataFrame, ws: Workspace, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Fold run events into per-run maxima held in the streaming state store; each micro-batch
    writes the runs it changed to the stored ledger state. A finish that arrives before its
    start waits in state and is applied when the start arrives."""
    maxima = runs.event_maxima(events)
    schema = maxima.schema
    path = ws.path("ledger_state")
    store.create_table(spark, path, schema, LEDGER_PARTITIONS)

    def write_batch(updated: DataFrame, batch_id: int) -> None:
        session = updated.sparkSession
        fresh = store.with_key_bucket(updated, "run_id")
        buckets = fresh.select(*LEDGER_PARTITIONS).distinct()
        old = store.read_partitions(session, path, schema, buckets, LEDGER_PARTITIONS, "run_id")
        content = old.join(fresh.select("run_id"), "run_id", "left_anti").unionByName(fresh)
        store.rewrite_partitions(
            session, content, buckets, path, f"b{batch_id}", schema, LEDGER_PARTITIONS
        )

    return (
        maxima.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_ledger(spark: SparkSession, ws: Workspace, schema) -> DataFrame:
    maxima = store.read_stored(spark, ws.path("ledger_state"), schema, LEDGER_PARTITIONS, "run_id")
    return runs.ledger_from_maxima(maxima.drop(*LEDGER_PARTITIONS))


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the micro-batch's rows as its own partition, replacing it if the batch is replayed."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


LOADABLE_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("valid_at", T.TimestampNTZType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("precipitation_prob", T.IntegerType()),
        T.StructField("wind_speed_kmh", T.DoubleType()),
    ]
)


def read_split(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written by the quarantine split, without the micro-batch column."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path).drop("batch_id")


def quarantine_job(
    spark: SparkSession, payloads: DataFrame, ws: Workspace, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Split arriving payloads into loadable hourly rows and quarantined documents. Payload ids
    already seen are dropped by the stream's de-duplication state."""
    distinct = payloads.dropDuplicates(["payload_id"])
    for path, schema in [(ws.quarantine, flatten.QUARANTINE_SCHEMA), (ws.path("loadable"), LOADABLE_SCHEMA)]:
        spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])).write.mode(
            "append"
        ).partitionBy("batch_id").parquet(path)

    def split_batch(batch: DataFrame, batch_id: int) -> None:
        validated = flatten.validate(batch).persist()
        try:
            _write_batch_partition(flatten.quarantine(validated), ws.quarantine, batch_id)
            _write_batch_partition(flatten.flatten(validated), ws.path("loadable"), batch_id)
        finally:
            validated.unpersist()

    return (
        distinct.writeStream.foreachBatch(split_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def incremental_job(
    spark: SparkSession,
    payloads: DataFrame,
    readings: DataFrame,
    ws: Workspace,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Load streamed payloads on top of the raw table resolved from the readings log.

    The first micro-batch merges the readings log along with its payloads; every micro-batch merges
    its payload rows by (fetch time, payload id, position), rewrites the touched mart days and
    records itself in the run ledger with deterministic event ids, also when it held nothing to
    load. Failed payloads go to the quarantine and mark their micro-batch as failed.
    """
    store.create_table(spark, ws.raw, state.STREAM_RAW_SCHEMA)
    store.create_table(spark, ws.mart, MART_SCHEMA)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        tag = f"b{batch_id}"
        run_id = f"incremental-{batch_id:09d}"
        validated = flatten.validate(batch, distinct=False).drop("body").persist()
        try:
            rows = state.payload_rows(validated)
            touched = materialise(state.touched_days(rows))
            if batch_id == 0:
                log = readings.withColumn("version", state.reading_version())
                rows = rows.unionByName(log.select(*rows.columns))
            record_failed(session, ws, flatten.quarantine(validated))
            as_run = validated.withColumn("run_id", F.lit(run_id))
            outcome = materialise(runs.run_outcomes(as_run, flatten.flatten(as_run)))
            state.merge_raw(session, ws, rows, tag)
        finally:
            validated.unpersist()
        if batch_id == 0:
            state.rebuild_mart(session, ws)
        else:
            state.update_mart(session, ws, touched, tag)
        runs.outcome_events(outcome).write.mode("append").parquet(ws.ledger)

    return (
        payloads.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
