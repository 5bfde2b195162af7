"""Run ledger fold."""

from daybrief.operators.runs import daily_health, latest_run, run_ledger
from tests.rows import ts

EVENTS = "event_id bigint, run_id string, source string, kind string, event_at timestamp_ntz, status string, rows_written int, message string"


def test_fold(spark):
    long_message = "Traceback: " + "x" * 3000  # made-up error text for the test
    events = [
        (1, "ok", "weather", "start", ts("2026-03-01 06:00:00"), "running", None, None),
        (2, "ok", "weather", "finish", ts("2026-03-01 06:01:00"), "success", 48, None),
        (2, "ok", "weather", "finish", ts("2026-03-01 06:01:00"), "success", 48, None),
        (3, "restarted", "weather", "start", ts("2026-03-01 06:00:00"), "running", None, None),
        (4, "restarted", "weather", "finish", ts("2026-03-01 06:00:30"), "failed", 0, long_message),
        (5, "restarted", "weather", "start", ts("2026-03-01 07:00:00"), "running", None, None),
        (6, "orphan", "weather", "finish", ts("2026-03-01 06:00:00"), "success", 1, None),
        (7, "failed", "weather", "start", ts("2026-03-01 08:00:00"), "running", None, None),
        (8, "failed", "weather", "finish", ts("2026-03-01 08:00:00"), "failed", 0, long_message),
        (9, "early", "weather", "finish", ts("2026-03-01 05:00:00"), "success", 5, None),
        (10, "early", "weather", "start", ts("2026-03-01 09:00:00"), "running", None, None),
    ]
    out = {r.run_id: r for r in run_ledger(spark.createDataFrame(events, EVENTS)).collect()}
    assert set(out) == {"ok", "restarted", "failed", "early"}
    assert (out["ok"].status, out["ok"].rows_written) == ("success", 48)
    assert out["restarted"].status == "running" and out["restarted"].finished_at is None
    assert out["restarted"].started_at == ts("2026-03-01 07:00:00")
    assert out["failed"].status == "failed" and len(out["failed"].message) == 500
    assert out["early"].status == "running"
    latest = latest_run(run_ledger(spark.createDataFrame(events, EVENTS))).collect()
    assert [r.run_id for r in latest] == ["early"]


def test_health_lists_quiet_days_and_stale_sources(spark):
    ledger = [
        ("a", "weather", ts("2026-03-01 23:59:00"), ts("2026-03-02 00:01:00"), "success", 48, None),
        ("b", "weather", ts("2026-03-01 06:00:00"), ts("2026-03-01 06:00:30"), "failed", 0, "x"),
        ("c", "weather", ts("2026-03-04 06:00:00"), None, "running", None, None),
    ]
    columns = "run_id string, source string, started_at timestamp_ntz, finished_at timestamp_ntz, status string, rows_written int, message string"
    out = daily_health(spark.createDataFrame(ledger, columns)).orderBy("run_date").collect()
    assert [(r.run_date.day, r.n_runs, r.n_success, r.n_failed, r.n_running, r.rows_written) for r in out] == [
        (1, 2, 1, 1, 0, 48), (2, 0, 0, 0, 0, 0), (3, 0, 0, 0, 0, 0), (4, 1, 0, 0, 1, 0)
    ]
    assert (out[0].avg_duration_s, out[0].max_duration_s, out[1].avg_duration_s) == (75.0, 120.0, None)
    assert [r.stale for r in out] == [True, False, True, True]
    assert out[0].last_success_at is None and out[3].last_success_at == ts("2026-03-02 00:01:00")
