"""Jobs that write: archive, replay, audited load, mart refresh and touched-day refresh."""

import uuid

from pyspark.sql import functions as F

from daybrief import weather
from daybrief.functions.clock import instant
from daybrief.operators import flatten, rollup
from daybrief.operators.latest import latest_per_key
from daybrief.operators.merge import upsert
from daybrief.plans import ingest, jobs
from daybrief.sources import payloads as payload_source
from daybrief.sources.store import Workspace
from daybrief.sources.tables import read_table
from tests.compare import norm


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


def workspace(tmp_path):
    return Workspace(str(tmp_path / uuid.uuid4().hex))


def test_archive_keeps_bodies_and_ignores_retries(spark, odd, tmp_path):
    ws = workspace(tmp_path)
    p = read_table(spark, odd, "payloads")
    first = payload_source.archive(spark, p, ws.archive)
    again = payload_source.archive(spark, p, ws.archive)
    back = payload_source.read_archive(spark, ws.archive)
    assert first == p.select("payload_id").distinct().count() and again == 0
    assert back.count() == first
    joined = back.join(p.dropDuplicates(["payload_id"]).select("payload_id", F.col("body").alias("orig")), "payload_id")
    assert joined.filter(F.col("body") != F.col("orig")).count() == 0
    assert back.filter(F.col("ingest_date") != F.to_date("fetched_at")).count() == 0


def test_replay_does_not_depend_on_file_split(spark, odd, tmp_path):
    p = read_table(spark, odd, "payloads")
    a, b = workspace(tmp_path), workspace(tmp_path)
    payload_source.archive(spark, p, a.archive)
    for part in p.randomSplit([1.0, 1.0, 1.0], seed=7):
        payload_source.archive(spark, part.repartition(3), b.archive)
    assert rows(jobs.replay_archive(spark, a)) == rows(jobs.replay_archive(spark, b))


def test_ingest_equals_upsert_of_resolved_loads_and_is_idempotent(spark, odd):
    audit = ingest.idempotency_audit(spark, odd).first()
    assert audit.passed and audit.duplicate_keys == 0 and audit.changed_rows == 0
    loaded = ingest.ingest_payloads(spark, odd).drop("ingested_at")
    expected = upsert(latest_per_key(read_table(spark, odd, "readings")), jobs.replay(read_table(spark, odd, "payloads")))
    assert rows(loaded) == rows(expected.drop("ingested_at"))


def test_refresh_marts_replaces_the_mart(spark, odd, tmp_path):
    ws = workspace(tmp_path)
    raw = latest_per_key(read_table(spark, odd, "readings"))
    first, n = jobs.refresh_marts(spark, ws, raw)
    expected = rollup.daily_conditions(rollup.stage_hourly(raw))
    assert rows(first) == rows(expected) and n == first.count()
    second, m = jobs.refresh_marts(spark, ws, raw.filter(F.col("location_name") != "Serra Calmóvia"))
    assert second.filter(F.col("location_name") == "Serra Calmóvia").count() == 0 and m == second.count() > 0


def test_touched_days_applied_to_old_mart_give_new_mart(spark, odd, tmp_path):
    ws = workspace(tmp_path)
    r = read_table(spark, odd, "readings")
    cutoff = instant("2026-04-01 00:00:00")
    old = r.filter(F.col("ingested_at") < cutoff)
    # A later load that empties one day (every hour restated as implausible), made up for the test.
    victim = old.select("location_name", F.to_date("valid_at").alias("d")).orderBy("location_name", "d").first()
    emptied = (
        r.filter((F.col("location_name") == victim.location_name) & (F.to_date("valid_at") == victim.d))
        .withColumn("temperature_c", F.lit(999.0))
        .withColumn("ingested_at", F.lit("2026-04-20 00:00:00").cast("timestamp_ntz"))
        .withColumn("source_run_id", F.lit("restatement"))
    )
    everything = r.unionByName(emptied)
    jobs.refresh_marts(spark, ws, latest_per_key(old))
    batch = everything.filter(F.col("ingested_at") >= cutoff)
    touched = jobs.touched_days(batch)
    scope = everything.withColumn("_d", F.to_date("valid_at")).join(
        touched.withColumnRenamed("valid_date", "_d"), ["location_name", "_d"], "left_semi"
    ).drop("_d")
    actions = jobs.mart_actions(latest_per_key(scope), latest_per_key(scope.filter(F.col("ingested_at") < cutoff)), touched)
    deletes = actions.filter(F.col("action") == "delete").select("location_name", "valid_date").collect()
    assert (victim.location_name, victim.d) in [(d.location_name, d.valid_date) for d in deletes]
    jobs.apply_mart_actions(spark, ws, actions, "t")
    new = rollup.daily_conditions(rollup.stage_hourly(latest_per_key(everything)))
    assert rows(jobs.read_mart(spark, ws.mart)) == rows(new.select(*weather.MART_COLUMNS))


def test_daily_refresh_is_repeatable(spark, odd):
    a = ingest.daily_refresh(spark, odd)
    b = ingest.daily_refresh(spark, odd)
    assert rows(a) == rows(b)
    assert {r.status for r in a.collect()} <= {"served", "refused", "no_data"}


def test_fanout_with_a_fake_transport(spark):
    from daybrief.sources.fanout import fetch_payloads

    places = spark.createDataFrame(
        [(1, "A", 1.0, 2.0, "UTC"), (2, "B", 3.0, 4.0, "Bad/Zone")],
        "place_id bigint, name string, latitude double, longitude double, timezone string",
    )

    def transport(lat, lon, tz):
        if tz == "Bad/Zone":
            raise ValueError("HTTP 400")
        return '{"latitude": %s}' % lat

    out = {r.location_name: (r.body, r.error) for r in fetch_payloads(places, transport, 2).collect()}
    assert out == {"A": ('{"latitude": 1.0}', None), "B": (None, "ValueError: HTTP 400")}


def test_a_failed_payload_is_quarantined_once(spark, tmp_path):
    ws = workspace(tmp_path)
    failed = spark.createDataFrame([(1, "r", "A", None, "malformed_json", None)] * 2, flatten.QUARANTINE_SCHEMA)
    for _ in range(2):
        jobs.record_failed(spark, ws, failed)
    assert spark.read.parquet(ws.quarantine).count() == 1
