"""Jobs over a lasting deployment: fetching, all-or-nothing loads, filling gaps and the daily run."""

import datetime as dt
import json
import uuid
from functools import partial

import pytest
from pyspark.sql import functions as F

from daybrief import weather
from daybrief.functions.clock import instant
from daybrief.operators import quality, rollup, serving
from daybrief.operators.latest import latest_per_key
from daybrief.plans import deployment, jobs
from daybrief.sources import payloads as payload_source
from daybrief.sources.fanout import fetch_payloads
from daybrief.sources.store import RAW_SCHEMA, Workspace
from daybrief.sources.tables import read_table
from tests.compare import norm
from tests.rows import PAYLOAD_SCHEMA, day_rows, ts

AT = dt.datetime(2026, 4, 13, 12)
PLACES = "place_id bigint, name string, latitude double, longitude double, timezone string"


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


@pytest.fixture
def ws(tmp_path):
    return Workspace(str(tmp_path / uuid.uuid4().hex))


def forecast(*hours, temperature=20.0):
    """A made-up forecast document for the given hours."""
    values = {m: [temperature] * len(hours) for m in weather.MEASURE_FIELDS}
    return json.dumps({"hourly": {"time": list(hours), **values}})


def counting_service(calls, latitude, longitude, timezone):
    """A made-up forecast service that notes each call in a folder."""
    with open(f"{calls}/{uuid.uuid4().hex}", "w") as note:
        note.write(str(latitude))
    if latitude == 2.0:
        raise TimeoutError("no answer")
    return "not a document" if latitude == 3.0 else forecast("2026-04-13T00:00", "2026-04-13T01:00", temperature=latitude)


def test_fetching_asks_each_place_once_and_loads_what_it_can(spark, ws, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    places = spark.createDataFrame(
        [(1, "A", 1.0, 0.0, "UTC"), (2, "B", 2.0, 0.0, None), (3, "C", 3.0, 0.0, "UTC"), (4, "D", None, 0.0, "UTC")], PLACES
    )
    target = spark.createDataFrame(
        [("A", ts("2026-04-13 00:00:00"), -9.0, 1, 1.0, ts("2026-04-12 00:00:00"), "old"),
         ("B", ts("2026-04-13 00:00:00"), -9.0, 1, 1.0, ts("2026-04-12 00:00:00"), "old")], RAW_SCHEMA
    )
    ask = partial(fetch_payloads, transport=partial(counting_service, str(calls)), tasks=2)
    raw = deployment.fetch_and_load(spark, ws, target, places, ask, "weather-run", AT)
    assert {(r.location_name, r.valid_at.hour, r.temperature_c, r.source_run_id) for r in raw.collect()} == {
        ("A", 0, 1.0, "weather-run"), ("A", 1, 1.0, "weather-run"), ("B", 0, -9.0, "old")
    }
    assert sorted(p.read_text() for p in calls.iterdir()) == ["1.0", "2.0", "3.0"]
    archived = {r.location_name: r for r in payload_source.read_archive(spark, ws.archive).collect()}
    assert set(archived) == {"A", "C"} and archived["C"].body == "not a document" and archived["A"].fetched_at == AT
    failures = {r.location_name: r.reason for r in deployment.fetch_failures(spark, ws).collect()}
    assert set(failures) == {"B", "C", "D"} and "no answer" in failures["B"] and failures["C"] == "malformed_json"
    run = deployment.ledger(spark, ws).first()
    assert (run.run_id, run.started_at, run.status, run.rows_written) == ("weather-run", AT, "failed", 2)
    assert run.message.startswith("3 place(s) failed") and run.finished_at >= AT


def test_a_run_that_breaks_is_recorded_and_raises(spark, ws):
    with pytest.raises(ValueError, match="broken"), deployment.recorded_run(spark, ws, "r", AT):
        raise ValueError("broken " * 200)
    run = deployment.ledger(spark, ws).first()
    assert run.status == "failed" and run.rows_written == 0 and len(run.message) == weather.MESSAGE_LIMIT
    assert deployment.new_run_id(AT) != deployment.new_run_id(AT)
    assert deployment.new_run_id(AT).startswith("weather-20260413T120000-")


def test_fetched_answers_equal_an_upsert_of_the_newest_documents(spark, odd):
    payloads, places = read_table(spark, odd, "payloads"), read_table(spark, odd, "places")
    located = {r.name for r in places.collect() if r.latitude is not None and r.longitude is not None}
    newest = {}
    for p in sorted(payloads.drop("body").distinct().collect(), key=lambda p: (p.fetched_at, p.payload_id)):
        newest[p.location_name] = p.payload_id
    asked = [i for name, i in newest.items() if name in located]
    answers = jobs.replay(payloads.filter(F.col("payload_id").isin(asked))).withColumn("ingested_at", instant(AT))
    expected = {tuple(r[:2]): tuple(norm(v) for v in r) for r in latest_per_key(read_table(spark, odd, "readings")).collect()}
    for r in answers.withColumn("source_run_id", F.lit(deployment.SAMPLE_RUN)).collect():
        expected[tuple(r[:2])] = tuple(norm(v) for v in r)
    assert rows(deployment.fetch_load(spark, odd)) == sorted(expected.values(), key=str)


def test_strict_loads_keep_whole_runs_or_nothing(spark, ws):
    at = ts("2026-04-01 00:00:00")
    twice = ("2026-10-25T02:00", "2026-10-25T02:00")
    payloads = spark.createDataFrame(
        [
            (1, "good", "A", "weather", at, forecast("2026-04-01T00:00")),
            (1, "good", "A", "weather", at, forecast("2026-04-01T00:00")),
            (2, "bad", "A", "weather", at, forecast("2026-04-01T00:00", "2026-04-01T01:00")),
            (3, "bad", "B", "weather", at, "{"),
            (4, "clock", "A", "weather", at, forecast(*twice)),
            (5, "two", "C", "weather", at, forecast("2026-04-01T00:00")),
            (6, "two", "C", "weather", at, forecast("2026-04-01T00:00")),
            (7, "empty", "A", "weather", at, "{}"),
        ],
        PAYLOAD_SCHEMA,
    )
    target = spark.createDataFrame([("Z", at, 1.0, 1, 1.0, at, "old")], RAW_SCHEMA)
    with pytest.raises(deployment.LoadsRefused, match="3 load") as refused:
        deployment.load_strictly(spark, ws, target, payloads)
    assert refused.value.count == 3
    assert {(r.location_name, r.source_run_id) for r in jobs.read_raw(spark, ws.raw).collect()} == {("Z", "old"), ("A", "good")}
    assert payload_source.read_archive(spark, ws.archive).count() == 7
    runs = {r.run_id: r for r in deployment.ledger(spark, ws).collect()}
    assert {k for k, r in runs.items() if r.status == "failed"} == {"bad", "clock", "two"}
    assert runs["good"].rows_written == 1 and runs["bad"].rows_written == 0 and "held more than once" in runs["clock"].message
    deployment.load_strictly(spark, ws, target, payloads.filter("run_id = 'good'"))


def test_strict_load_equals_a_replay_of_the_good_runs(spark, odd):
    payloads = read_table(spark, odd, "payloads")
    loaded = deployment.strict_load(spark, odd)
    flat = jobs.flatten.flatten(jobs.flatten.validate(payloads))
    bad = {r.run_id for r in jobs.flatten.quarantine(jobs.flatten.validate(payloads)).collect()}
    seen = set()
    for r in flat.collect():
        key = (r.run_id, r.location_name, r.valid_at)
        if key in seen:
            bad.add(r.run_id)
        seen.add(key)
    good = payloads.filter(~F.col("run_id").isin(list(bad)))
    assert bad and rows(loaded) == rows(jobs.replay(good))


def test_gaps_are_filled_once_and_held_hours_stay(spark, ws):
    at = ts("2026-03-05 00:00:00")
    readings = day_rows("A", "2026-03-05", temp=999.0, hours=range(3)) + day_rows("A", "2026-03-06", hours=range(21))
    raw = spark.createDataFrame([r[:7] for r in readings], RAW_SCHEMA)
    jobs.store.write_full(jobs.store.with_partitions(raw, "valid_at"), ws.raw)
    jobs.refresh_marts(spark, ws, jobs.read_raw(spark, ws.raw))
    hours = [f"2026-03-05T{h:02d}:00" for h in range(24)]
    archived = spark.createDataFrame([(1, "r", "A", "weather", at, forecast(*hours))], PAYLOAD_SCHEMA)
    assert deployment.fill_gaps(spark, ws, archived) == 21
    assert deployment.fill_gaps(spark, ws, archived) == 0
    filled = {r.valid_at: r.temperature_c for r in jobs.read_raw(spark, ws.raw).collect()}
    assert len(filled) == 45 and filled[ts("2026-03-05 02:00:00")] == 999.0 and filled[ts("2026-03-05 03:00:00")] == 20.0
    mart = {str(r.valid_date): r.hours_observed for r in jobs.read_mart(spark, ws.mart).collect()}
    assert mart == {"2026-03-05": 21, "2026-03-06": 21}


def test_backfill_reports_every_short_day(spark, odd):
    raw = latest_per_key(read_table(spark, odd, "readings"))
    replayed = jobs.replay(read_table(spark, odd, "payloads"))
    filled = raw.unionByName(replayed.join(raw, weather.KEY, "left_anti"))

    def hours(table):
        mart = rollup.daily_conditions(rollup.stage_hourly(table))
        return {(r.location_name, r.valid_date): r.hours_observed for r in mart.collect()}

    before, after, expected = hours(raw), hours(filled), set()
    for place in read_table(spark, odd, "places").collect():
        for n in range(44):
            key = (place.name, dt.date(2026, 3, 1) + dt.timedelta(n))
            if before.get(key, 0) < 20:
                expected.add((place.place_id, *key, before.get(key, 0), after.get(key, 0), after.get(key, 0) >= 20))
    assert {tuple(r) for r in deployment.backfill_gaps(spark, odd).collect()} == expected


def test_daily_runs_build_on_one_store(spark, odd, ws):
    payloads, places = read_table(spark, odd, "payloads"), read_table(spark, odd, "places")
    kept = []
    for at in (dt.datetime.fromisoformat(t) for t in deployment.SAMPLE_DAYS):
        pages = deployment.run_day(spark, ws, payloads, places, at)
        raw = jobs.replay(payloads.filter(F.col("fetched_at") <= instant(at)))
        mart = rollup.daily_conditions(rollup.stage_hourly(raw))
        gates = quality.gate_by_location(raw, mart, places, instant(at))
        expected = serving.place_pages(places, mart, gates, instant(at))
        assert rows(jobs.read_raw(spark, ws.raw)) == rows(raw)
        assert rows(jobs.read_mart(spark, ws.mart)) == rows(mart)
        assert rows(pages.drop("run_at")) == rows(expected)
        kept.append(rows(pages))
    again = deployment.run_day(spark, ws, payloads, places, dt.datetime.fromisoformat(deployment.SAMPLE_DAYS[0]))
    assert rows(again) == kept[0]
    runs = deployment.ledger(spark, ws).collect()
    assert len(runs) == 3 and all(r.status == "success" for r in runs)
    assert payload_source.read_archive(spark, ws.archive).count() == payloads.filter(
        F.col("fetched_at") <= instant(AT)).select("payload_id").distinct().count()
