"""Filling gaps adds files to the raw table and leaves the stored ones alone."""

from daybrief.plans import deployment, jobs
from daybrief.sources import store
from daybrief.sources.store import Workspace
from tests.rows import PAYLOAD_SCHEMA, RAW_SCHEMA, day_rows, ts


def test_stored_hours_are_not_written_again(spark, tmp_path):
    ws = Workspace(str(tmp_path / "store"))
    held = spark.createDataFrame([r[:7] for r in day_rows("A", "2026-03-01", hours=range(5))], RAW_SCHEMA)
    store.write_full(store.with_partitions(held, "valid_at"), ws.raw)
    jobs.refresh_marts(spark, ws, jobs.read_raw(spark, ws.raw))
    before = set(spark.read.parquet(ws.raw).inputFiles())
    # A forecast document made up for the test.
    body = '{"hourly": {"time": ["2026-03-01T04:00", "2026-03-01T05:00"], "temperature_2m": [1.0, 2.0]}}'
    archived = spark.createDataFrame([(1, "run-p", "A", "weather", ts("2026-03-01 00:00:00"), body)], PAYLOAD_SCHEMA)
    assert deployment.fill_gaps(spark, ws, archived) == 1
    assert before < set(spark.read.parquet(ws.raw).inputFiles())
    assert jobs.read_mart(spark, ws.mart).first().hours_observed == 6
    assert deployment.fill_gaps(spark, ws, archived) == 0
