"""Checks and gate at their boundaries, with empty inputs."""

import datetime as dt

from daybrief.functions.clock import instant
from daybrief.operators import quality, rollup
from daybrief.operators.latest import latest_per_key
from tests.rows import READINGS_SCHEMA, day_rows, ts

AS_OF = "2026-03-02 06:00:00"


def raw_of(spark, rows):
    return latest_per_key(spark.createDataFrame(rows, READINGS_SCHEMA))


def test_freshness_boundary(spark):
    exactly = raw_of(spark, day_rows("A", "2026-03-01", ingested="2026-03-01 06:00:00", hours=[0]))
    just_under = raw_of(spark, day_rows("A", "2026-03-01", ingested="2026-03-01 06:00:00.000001", hours=[0]))
    assert quality.check_freshness(exactly, instant(AS_OF)).first().passed is False
    r = quality.check_freshness(just_under, instant(AS_OF)).first()
    assert r.passed is True and r.status == "PASS"


def test_empty_input_closes_the_gate(spark):
    raw = raw_of(spark, [])
    mart = rollup.daily_conditions(rollup.stage_hourly(raw))
    report = quality.quality_report(raw, mart, instant(AS_OF))
    rows = {r.name: r for r in report.collect()}
    assert rows["freshness"].passed is False and rows["freshness"].observed is None
    assert rows["today_present"].passed is False
    assert rows["day_completeness"].passed is True
    g = quality.gate(report).first()
    assert g.gate_open is False and g.failed == ["freshness", "today_present"] and g.checks_run == 5
    assert quality.gate(report.limit(0)).first().failed == ["freshness", "today_present", "value_ranges", "grain_unique"]


def test_completeness_counts_days_under_20_hours(spark):
    rows = day_rows("A", "2026-03-01", hours=range(19)) + day_rows("B", "2026-03-01", hours=range(20))
    rows += day_rows("C", "2026-02-28", hours=range(5))
    mart = rollup.daily_conditions(rollup.stage_hourly(raw_of(spark, rows)))
    r = quality.check_completeness(mart).first()
    assert r.observed == 2 and r.passed is False and r.status == "WARN"
    assert r.first_dates == [dt.date(2026, 2, 28), dt.date(2026, 3, 1)] and r.first_locations == ["C", "A"]


def test_ranges_rules(spark):
    base = ("A", None, 20.0, 10, 5.0, ts("2026-03-01 06:00:00"), "r", 0)

    def row(h, **kw):
        r = list(base)
        r[1] = ts(f"2026-03-01 {h:02d}:00:00")
        for i, name in enumerate(["temperature_c", "precipitation_prob", "wind_speed_kmh"]):
            if name in kw:
                r[2 + i] = kw[name]
        return tuple(r)

    rows = [
        row(0), row(1, precipitation_prob=None), row(2, wind_speed_kmh=None), row(3, wind_speed_kmh=500.0),
        row(4, temperature_c=None), row(5, temperature_c=float("nan")), row(6, temperature_c=60.1),
        row(7, precipitation_prob=101), row(8, wind_speed_kmh=-0.1), row(9, temperature_c=999.0, precipitation_prob=-1),
        row(10, temperature_c=-60.0, precipitation_prob=0),
    ]
    assert quality.check_ranges(raw_of(spark, rows)).first().observed == 6


def test_tiers(spark):
    raw = raw_of(spark, day_rows("A", "2026-03-01", ingested="2026-03-01 22:00:00", hours=[0]))
    assert quality.freshness_tiers(raw, instant(AS_OF)).first().tier == "pass"
    assert quality.freshness_tiers(raw, instant("2026-03-02 06:00:00.000001")).first().tier == "warn"
    assert quality.freshness_tiers(raw, instant("2026-03-02 22:00:00")).first().tier == "warn"
    assert quality.freshness_tiers(raw, instant("2026-03-02 22:00:01")).first().tier == "error"


def test_per_place_gate_starts_from_places(spark):
    places = spark.createDataFrame(
        [(1, "A", "UTC"), (2, "Silent", "UTC"), (3, "NoZone", None)], "place_id bigint, name string, timezone string"
    )
    raw = raw_of(spark, day_rows("A", "2026-03-02", ingested="2026-03-02 05:00:00") + day_rows("Unknown", "2026-03-02"))
    mart = rollup.daily_conditions(rollup.stage_hourly(raw))
    g = {r.name: r for r in quality.gate_by_location(raw, mart, places, instant(AS_OF)).collect()}
    assert set(g) == {"A", "Silent", "NoZone"}
    assert g["A"].gate_open is True and g["A"].failed == []
    assert g["Silent"].gate_open is False and g["Silent"].failed == ["freshness", "today_present"]
    assert g["NoZone"].covered is False


def test_result_does_not_depend_on_session_time_zone(spark, odd):
    from daybrief.plans import marts

    before = sorted(map(str, marts.daily_conditions(spark, odd).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        after = sorted(map(str, marts.daily_conditions(spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_gate_is_signalled_to_the_caller(spark, odd, capsys):
    import pytest

    from daybrief.plans import quality as plans

    assert plans.run_quality_gate(spark, odd) is False
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == 5 and any(line.startswith("value_ranges: FAIL") for line in lines)
    assert [line.split(":")[0] for line in lines] == ["freshness", "today_present", "day_completeness", "value_ranges", "grain_unique"]
    with pytest.raises(plans.GateClosed):
        plans.run_quality_gate(spark, odd, strict=True)
