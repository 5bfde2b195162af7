"""Alarms for silent places: late loads, restarts, and timers that need no new data."""

import datetime as dt
import time

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybrief.functions.clock import MICROS_PER_HOUR, instant
from daybrief.operators import quality
from daybrief.plans.duckdb_sql import SILENCE_ALARMS
from daybrief.sources.store import Workspace
from daybrief.sources.tables import read_table
from daybrief.streaming import silences
from tests.compare import difference
from tests.rows import READINGS_SCHEMA, day_rows
from tests.test_streaming import Landing

AS_OF = dt.datetime(2026, 4, 13, 12)


@given(st.lists(st.lists(st.integers(0, 200)), min_size=1), st.integers(200, 240))
def test_silences_do_not_depend_on_the_order_of_arrivals(loads, now):
    stretches = []
    for load in loads:
        stretches = silences.join_arrivals(stretches, [hour * MICROS_PER_HOUR for hour in load])
    hours = sorted({hour for load in loads for hour in load})
    expected = [
        (since, since + 8, since + 24 if end - since > 24 else None, after)
        for since, after in zip(hours, [*hours[1:], None])
        for end in [now if after is None else after]
        if end - since > 8
    ]
    scaled = [tuple(None if t is None else t * MICROS_PER_HOUR for t in row) for row in expected]
    assert silences.silences(stretches, now * MICROS_PER_HOUR) == scaled


def test_late_and_repeated_loads_and_a_restart_give_the_same_alarms(spark, odd, tmp_path):
    readings, places = read_table(spark, odd, "readings"), read_table(spark, odd, "places")
    ws, landing = Workspace(str(tmp_path / "store")), Landing(spark, tmp_path, readings.schema)
    early, late = readings.where("hour(ingested_at) < 9"), readings.where("hour(ingested_at) >= 9")
    for part in (late, early, readings):
        landing.drop(part)
        silences.silence_job(spark, landing.stream(), ws, ws.path("_checkpoint"), AS_OF).awaitTermination()
    found = silences.read_silences(spark, ws, places)
    assert difference(found, odd, SILENCE_ALARMS) == ""

    open_now = {r.name: r for r in found.where("silent_since IS NOT NULL AND resumed_at IS NULL").collect()}
    for name in [r.name for r in places.limit(5).collect()]:
        counted = readings.where((F.col("location_name") == name) & (F.col("ingested_at") <= instant(AS_OF)))
        tier = quality.freshness_tiers(counted, instant(AS_OF)).first().tier
        alarm = open_now.get(name)
        heard = counted.count() > 0
        assert tier == ("error" if not heard or (alarm and alarm.failed_at) else "warn" if alarm else "pass")


def test_an_alarm_is_raised_when_due_without_new_data(spark, tmp_path):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    due = now + dt.timedelta(seconds=25)
    loaded = (due - dt.timedelta(hours=8)).isoformat(sep=" ")
    # A load made up for the test: the place falls silent for 8 hours while the stream runs.
    rows = spark.createDataFrame(day_rows("Quiet", "2026-03-01", ingested=loaded), READINGS_SCHEMA)
    places = spark.createDataFrame([(1, "Quiet"), (2, "Never heard")], "place_id bigint, name string")
    ws, landing = Workspace(str(tmp_path / "store")), Landing(spark, tmp_path, rows.schema)
    landing.drop(rows)
    every_second = {"processingTime": "1 second"}
    query = silences.silence_job(spark, landing.stream(), ws, ws.path("_checkpoint"), trigger=every_second)
    deadline, alarms = time.monotonic() + 90, []
    try:
        while not alarms and time.monotonic() < deadline:
            time.sleep(2)
            found = silences.read_silences(spark, ws, places).collect()
            alarms = [r for r in found if r.silent_since]
            assert not alarms or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) > due
    finally:
        query.stop()
    assert [(r.warned_at, r.failed_at, r.resumed_at) for r in alarms] == [(due, None, None)]
