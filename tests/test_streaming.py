"""Streaming jobs: restart, repeats and late rows give the batch answer."""

import shutil
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybrief import weather
from daybrief.functions.clock import instant
from daybrief.operators import flatten, quality, rollup, runs
from daybrief.operators.latest import latest_per_key
from daybrief.operators.merge import upsert
from daybrief.plans import jobs as batch_jobs
from daybrief.sources import store
from daybrief.sources.store import MART_SCHEMA, Workspace
from daybrief.sources.tables import read_table
from daybrief.plans import streams
from daybrief.streaming import jobs, state
from daybrief.streaming.sources import stream_files
from tests.compare import norm


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


class Landing:
    """A landing folder that receives batches of a table as new sub-folders."""

    def __init__(self, spark, tmp_path, schema):
        self.spark, self.schema = spark, schema
        self.folder = str(tmp_path / f"landing-{uuid.uuid4().hex[:8]}")
        self.n = 0

    def drop(self, df):
        df.coalesce(1).write.parquet(f"{self.folder}/{self.n:03d}")
        self.n += 1

    def stream(self):
        return stream_files(self.spark, f"{self.folder}/*", "*.parquet", self.schema, max_files=1)


def workspace(tmp_path):
    return Workspace(str(tmp_path / uuid.uuid4().hex))


def run(query):
    query.awaitTermination()


def test_raw_and_mart_streams_survive_restart_repeats_and_emptied_days(spark, odd, tmp_path):
    r = read_table(spark, odd, "readings")
    first, second, third = r.randomSplit([1.0, 1.0, 1.0], seed=11)
    victim = r.select("location_name", F.to_date("valid_at").alias("d")).orderBy("location_name", "d").first()
    # A late restatement that makes one whole day implausible, made up for the test.
    emptied = (
        r.filter((F.col("location_name") == victim.location_name) & (F.to_date("valid_at") == victim.d))
        .withColumn("temperature_c", F.lit(999.0))
        .withColumn("ingested_at", F.lit("2026-05-01 00:00:00").cast("timestamp_ntz"))
        .withColumn("source_run_id", F.lit("restatement"))
    )
    ws, land = workspace(tmp_path), Landing(spark, tmp_path, r.schema)
    spark.conf.set(store.BUCKETS_KEY, "3")
    try:
        land.drop(first)
        run(jobs.readings_job(spark, land.stream(), ws, ws.path("_cp"), with_mart=True))
        land.drop(third)
        land.drop(emptied)
        land.drop(first)
        land.drop(second)
        run(jobs.readings_job(spark, land.stream(), ws, ws.path("_cp"), with_mart=True))
    finally:
        spark.conf.unset(store.BUCKETS_KEY)
    assert spark.read.parquet(ws.raw).select("loc_bucket").distinct().count() == 3
    everything = r.unionByName(emptied)
    raw = state.read_raw(spark, ws).select(*weather.RAW_COLUMNS)
    assert rows(raw) == rows(latest_per_key(everything))
    mart = store.read_stored(spark, ws.mart, MART_SCHEMA).select(*weather.MART_COLUMNS)
    expected = rollup.daily_conditions(rollup.stage_hourly(latest_per_key(everything)))
    assert rows(mart) == rows(expected)
    assert mart.filter((F.col("location_name") == victim.location_name) & (F.col("valid_date") == victim.d)).count() == 0


def test_gate_stream_equals_batch_gate(spark, odd, tmp_path):
    r = read_table(spark, odd, "readings")
    places = read_table(spark, odd, "places")
    a, b = r.randomSplit([1.0, 1.0], seed=5)
    ws, land = workspace(tmp_path), Landing(spark, tmp_path, r.schema)
    land.drop(a)
    land.drop(b)
    t = instant("2026-04-13 12:00:00")
    run(jobs.readings_job(spark, land.stream(), ws, ws.path("_cp"), places=places, as_of=t))
    raw = latest_per_key(r)
    expected = quality.gate_by_location(raw, rollup.daily_conditions(rollup.stage_hourly(raw)), places, t)
    assert rows(state.read_gates(spark, ws)) == rows(expected)


EVENTS = "event_id bigint, run_id string, source string, kind string, event_at timestamp_ntz, status string, rows_written int, message string"


def test_ledger_stream_applies_a_finish_that_arrived_first(spark, odd, tmp_path):
    events = read_table(spark, odd, "run_log")
    ws, land = workspace(tmp_path), Landing(spark, tmp_path, events.schema)
    land.drop(events.filter(F.col("kind") == "finish"))
    schema = runs.event_maxima(events).schema
    run(jobs.ledger_job(spark, land.stream(), ws, ws.path("_cp")))
    assert jobs.read_ledger(spark, ws, schema).count() == 0
    land.drop(events.filter(F.col("kind") == "start"))
    land.drop(events)
    run(jobs.ledger_job(spark, land.stream(), ws, ws.path("_cp")))
    assert rows(jobs.read_ledger(spark, ws, schema)) == rows(runs.run_ledger(events))


def test_quarantine_stream_ignores_repeated_payloads(spark, odd, tmp_path):
    p = read_table(spark, odd, "payloads")
    ws, land = workspace(tmp_path), Landing(spark, tmp_path, p.schema)
    a, b = p.randomSplit([1.0, 1.0], seed=2)
    land.drop(a)
    land.drop(p)
    land.drop(b)
    run(jobs.quarantine_job(spark, land.stream(), ws, ws.path("_cp")))
    got = jobs.read_split(spark, ws.quarantine, flatten.QUARANTINE_SCHEMA)
    v = flatten.validate(p)
    assert rows(got) == rows(flatten.quarantine(v))
    assert rows(jobs.read_split(spark, ws.path("loadable"), jobs.LOADABLE_SCHEMA)) == rows(flatten.flatten(v))


def both(payloads):
    validated = flatten.validate(payloads)
    return validated, flatten.flatten(validated)


def test_incremental_refresh_equals_batch_replay_on_top_of_readings(spark, odd, tmp_path):
    p = read_table(spark, odd, "payloads")
    r = read_table(spark, odd, "readings")
    ws, land = workspace(tmp_path), Landing(spark, tmp_path, p.schema)
    late, early = p.randomSplit([1.0, 1.0], seed=9)
    land.drop(late)
    run(jobs.incremental_job(spark, land.stream(), r, ws, ws.path("_cp")))
    land.drop(early)
    land.drop(late)
    run(jobs.incremental_job(spark, land.stream(), r, ws, ws.path("_cp")))
    expected = upsert(latest_per_key(r), batch_jobs.replay(p))
    assert rows(state.read_raw(spark, ws).select(*weather.RAW_COLUMNS)) == rows(expected)
    mart = store.read_stored(spark, ws.mart, MART_SCHEMA).select(*weather.MART_COLUMNS)
    assert rows(mart) == rows(rollup.daily_conditions(rollup.stage_hourly(expected)))
    ledger = {r.run_id: r for r in runs.run_ledger(spark.read.schema(runs.EVENT_SCHEMA).parquet(ws.ledger)).collect()}
    assert sorted(ledger) == [f"incremental-{n:09d}" for n in range(3)]
    first = runs.run_outcomes(*both(late.withColumn("run_id", F.lit("one")))).first()
    run_0 = ledger["incremental-000000000"]
    assert (run_0.status, run_0.rows_written, run_0.message) == (first.status, first.rows_written, first.message)
    failed = flatten.quarantine(flatten.validate(p))
    assert rows(spark.read.schema(flatten.QUARANTINE_SCHEMA).parquet(ws.quarantine)) == rows(failed) != []


def test_a_micro_batch_without_loadable_rows_is_in_the_ledger(spark, odd, tmp_path):
    p = read_table(spark, odd, "payloads").limit(1).withColumn("body", F.lit("{"))
    ws, land = workspace(tmp_path), Landing(spark, tmp_path, p.schema)
    land.drop(p)
    run(jobs.incremental_job(spark, land.stream(), read_table(spark, odd, "readings"), ws, ws.path("_cp")))
    run_0 = runs.run_ledger(spark.read.schema(runs.EVENT_SCHEMA).parquet(ws.ledger)).first()
    assert (run_0.status, run_0.rows_written) == ("failed", 0) and "malformed_json" in run_0.message


@pytest.mark.parametrize("files", [1, 3])
def test_stream_reads_a_table_stored_as_a_folder_of_files(spark, odd, tmp_path, files):
    folder = str(tmp_path)
    log = read_table(spark, odd, "run_log")
    log.repartition(files).write.parquet(f"{folder}/run_log.parquet")
    got = streams.stream_run_ledger(spark, folder)
    assert rows(got) == rows(runs.run_ledger(log).select(*got.columns)) != []


def test_stream_reads_a_table_stored_as_one_file(spark, odd):
    got = streams.stream_run_ledger(spark, odd)
    assert rows(got) == rows(runs.run_ledger(read_table(spark, odd, "run_log")).select(*got.columns)) != []


def test_restart_finishes_a_swap_that_lost_the_old_partition(spark, tmp_path):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
    path, parts = str(tmp_path / "table"), ["key_bucket"]
    content = spark.createDataFrame([("a", 1, 0), ("b", 2, 0), ("c", 3, 1)], "name string, n bigint, key_bucket int")
    store.create_table(spark, path, schema, parts)
    store.rewrite_partitions(spark, content, content, path, "first", schema, parts)
    before = rows(store.read_stored(spark, path, schema, parts, "name"))
    assert len(before) == 3 and not list((tmp_path / "table_staging").iterdir())
    # The state after a crash: new rows are staged in full, the old partition is gone.
    content.write.partitionBy(*parts).parquet(f"{store.staging_folder(path)}/second")
    shutil.rmtree(tmp_path / "table" / "key_bucket=0")
    assert store.finish_swaps(spark, path, schema, parts) == 1
    assert rows(store.read_stored(spark, path, schema, parts, "name")) == before
    assert store.finish_swaps(spark, path, schema, parts) == 0
