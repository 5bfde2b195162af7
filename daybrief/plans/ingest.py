"""Payload, load, ledger and mart-maintenance plans over a data folder.

Plans that write get a fresh workspace under the session's shared checkpoint folder, so a run
never reads tables an earlier run left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.functions.clock import instant
from daybrief.operators import flatten, merge, quality, rollup, runs, serving
from daybrief.operators.latest import latest_per_key as resolve_latest
from daybrief.plans import base, jobs
from daybrief.session import materialise, new_workspace
from daybrief.sources import fanout
from daybrief.sources import payloads as payload_source
from daybrief.sources.store import Workspace
from daybrief.sources.tables import read_table


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payloads")


def payload_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Payload documents read with the fixed forecast schema; malformed bodies stay visible."""
    return payload_source.scan(_payloads(spark, folder))


def flatten_payload(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per forecast hour of every loadable payload."""
    rows = flatten.flatten(flatten.validate(_payloads(spark, folder), distinct=False))
    return rows.dropDuplicates(["payload_id", "position"])


def payload_shape_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How each parsed payload's measure arrays line up with its time array."""
    return flatten.shape_audit(flatten.validate(_payloads(spark, folder), distinct=False)).dropDuplicates(["payload_id"])


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads that cannot be loaded, written to their own table and read back."""
    ws = Workspace(new_workspace(spark, "quarantine"))
    failed = flatten.quarantine(flatten.validate(_payloads(spark, folder), distinct=False)).dropDuplicates(["payload_id"])
    failed.write.mode("overwrite").parquet(ws.quarantine)
    return spark.read.schema(flatten.QUARANTINE_SCHEMA).parquet(ws.quarantine)


def archive_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct payload appended to the archive by source and UTC day, then read back."""
    ws = Workspace(new_workspace(spark, "archive"))
    payload_source.archive(spark, _payloads(spark, folder), ws.archive)
    return payload_source.read_archive(spark, ws.archive).select(
        "payload_id", "run_id", "location_name", "source", "fetched_at", "ingest_date", "body"
    )


def archive_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table rebuilt from the archive alone, in original fetch order."""
    ws = Workspace(new_workspace(spark, "replay"))
    payload_source.archive(spark, _payloads(spark, folder), ws.archive)
    return jobs.replay_archive(spark, ws)


def payload_daily_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily conditions built straight from the payload documents."""
    return rollup.daily_conditions(rollup.stage_hourly(jobs.replay(_payloads(spark, folder))))


def ingest_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Audited load of every payload on top of the current raw table."""
    ws = Workspace(new_workspace(spark, "ingest"))
    return jobs.ingest(spark, ws, base.readings(spark, folder), _payloads(spark, folder)).raw


def idempotency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load the payloads twice, as real writes, and compare the two raw tables."""
    ws = Workspace(new_workspace(spark, "idempotency"))
    payloads = _payloads(spark, folder)
    first = jobs.ingest(spark, ws, base.readings(spark, folder), payloads, ws.path("raw_first")).raw
    second = jobs.ingest(spark, ws, first, payloads, ws.path("raw_second")).raw
    return merge.compare_tables(first, second)


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome per payload run, with its start and finish appended to the run ledger."""
    ws = Workspace(new_workspace(spark, "outcomes"))
    validated = flatten.validate(_payloads(spark, folder), distinct=False)
    outcomes = runs.run_outcomes(validated, flatten.flatten(validated))
    runs.outcome_events(outcomes).write.mode("append").parquet(ws.ledger)
    events = spark.read.schema(runs.EVENT_SCHEMA).parquet(ws.ledger)
    ledger = runs.run_ledger(events).select("run_id", F.col("status").alias("ledger_status"))
    return outcomes.join(ledger, "run_id").select(
        "run_id", "source", "started_at", "n_payloads", "n_failed", "rows_written", "status", "message"
    )


def restated_batch(spark: SparkSession, folder: str, cutoff: str = base.CUTOFF) -> tuple[DataFrame, DataFrame]:
    """The raw table as it stood at cutoff, and the newest rows of the loads ingested since."""
    r = base.readings(spark, folder)
    at = F.col("ingested_at")
    return resolve_latest(r.filter(at < instant(cutoff))), resolve_latest(r.filter(at >= instant(cutoff)))


def upsert_restate(spark: SparkSession, folder: str, cutoff: str = base.CUTOFF) -> DataFrame:
    """Merge the loads ingested since cutoff into the raw table as it stood at cutoff.

    The merged table is written and read back; the number of merged rows is printed.
    """
    ws = Workspace(new_workspace(spark, "restate"))
    rows = jobs.write_merged(*restated_batch(spark, folder, cutoff), ws.raw)
    print(f"merged {rows} restated rows")
    return jobs.read_raw(spark, ws.raw)


def contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the readings log that break the raw table's write contract, per load."""
    return merge.contract_violations(base.readings(spark, folder))


def run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The current state of every started ingestion run."""
    return runs.run_ledger(read_table(spark, folder, "run_log"))


def pipeline_health(spark: SparkSession, folder: str) -> DataFrame:
    """Each source's runs, failures, rows and durations by day, and whether it had gone stale."""
    return runs.daily_health(run_ledger(spark, folder))


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent run per source."""
    return runs.latest_run(run_ledger(spark, folder))


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the current raw rows as a view and replace the stored mart."""
    ws = Workspace(new_workspace(spark, "marts"))
    mart, _ = jobs.refresh_marts(spark, ws, base.raw(spark, folder))
    return mart


def mart_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The mart written as a stored table, replacing it wholly, read back with the written count."""
    ws = Workspace(new_workspace(spark, "mart"))
    mart, rows = jobs.refresh_marts(spark, ws, base.raw(spark, folder))
    return mart.withColumn("rows_reported", F.lit(rows).cast("bigint"))


def touched_day_refresh(spark: SparkSession, folder: str, cutoff: str = base.CUTOFF) -> DataFrame:
    """Recompute only the days touched by rows ingested since cutoff; delete days they emptied.

    The old mart is stored first; the actions then rewrite its touched partitions.
    """
    ws = Workspace(new_workspace(spark, "touched"))
    r = base.readings(spark, folder)
    old_readings = r.filter(F.col("ingested_at") < instant(cutoff))
    batch = r.filter(F.col("ingested_at") >= instant(cutoff))
    jobs.refresh_marts(spark, ws, resolve_latest(old_readings))
    touched = jobs.touched_days(batch)
    in_scope = r.withColumn("_day", F.to_date("valid_at")).join(
        touched.withColumnRenamed("valid_date", "_day"), ["location_name", "_day"], "left_semi"
    ).drop("_day")
    actions = materialise(
        jobs.mart_actions(
            resolve_latest(in_scope),
            resolve_latest(in_scope.filter(F.col("ingested_at") < instant(cutoff))),
            touched,
        )
    )
    jobs.apply_mart_actions(spark, ws, actions, "touched")
    return actions


def daily_refresh(spark: SparkSession, folder: str, as_of: str = base.AS_OF) -> DataFrame:
    """Scheduled run: ingest payloads, rebuild the mart, write the quality report, serve briefs
    behind the per-place gate."""
    ws = Workspace(new_workspace(spark, "daily"))
    raw = jobs.ingest(spark, ws, base.readings(spark, folder), _payloads(spark, folder)).raw
    mart, _ = jobs.refresh_marts(spark, ws, raw)
    t = instant(as_of)
    # The report and the gates need the same figures of the raw table.
    days = materialise(quality.day_figures(raw))
    jobs.record_report(quality.quality_report(days, mart, t), ws)
    places = base.places(spark, folder)
    gates = quality.gate_by_location(days, mart, places, t)
    return serving.morning_brief(
        read_table(spark, folder, "brief_requests"), read_table(spark, folder, "profiles"), places, mart, gates
    )


def payload_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """One forecast document per place, offline: each place's newest archived document.

    With network access, ``daybrief.sources.fanout.fetch_payloads`` fetches the same shape from
    the forecast service.
    """
    return fanout.replay_payloads(base.places(spark, folder), payload_source.distinct_payloads(_payloads(spark, folder)))
