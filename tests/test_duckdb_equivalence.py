"""Every plan with a DuckDB statement returns the same rows as that statement."""

import pytest

from daybrief.plans import duckdb_sql, ingest, marts, quality, serving, streams
from tests.compare import difference

MODULES = [marts, quality, serving, ingest, streams]
SLOW = {
    "stream_raw_merge",
    "stream_daily_conditions",
    "stream_gate_by_location",
    "silence_alarms",
    "touched_day_refresh",
    "archive_replay",
    "incremental_refresh",
    "archive_roundtrip",
    "mart_roundtrip",
    "ingest_payloads",
    "idempotency_audit",
    "daily_refresh",
}


def plan(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


FAST = sorted(n for n in duckdb_sql.STATEMENTS if n not in SLOW)


@pytest.mark.parametrize("name", FAST)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_plan_matches_duckdb(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert difference(plan(name)(spark, folder), folder, duckdb_sql.STATEMENTS[name]) == ""


@pytest.mark.parametrize("name", sorted(SLOW))
def test_stored_plan_matches_duckdb(spark, odd, name):
    assert difference(plan(name)(spark, odd), odd, duckdb_sql.STATEMENTS[name]) == ""


@pytest.mark.parametrize("name", ["payload_scan", "payload_shape_audit", "daily_conditions", "morning_brief"])
def test_plan_does_not_depend_on_ansi_mode(spark, odd, name):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert difference(plan(name)(spark, odd), odd, duckdb_sql.STATEMENTS[name]) == ""
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
