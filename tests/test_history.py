"""Past gates against the gate of each day's own readings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybrief.functions.clock import instant
from daybrief.operators import quality, rollup
from daybrief.operators.history import gate_history
from daybrief.operators.latest import latest_per_key
from daybrief.plans import quality as plans
from daybrief.sources.tables import read_table
from tests.rows import READINGS_SCHEMA, day_rows


@pytest.mark.parametrize("which", ["odd", "small"])
def test_each_day_equals_the_gate_of_what_was_known_then(spark, request, which):
    folder = request.getfixturevalue(which)
    readings, places = read_table(spark, folder, "readings"), read_table(spark, folder, "places")
    got = {(r.place_id, r.report_date): r for r in plans.gate_history(spark, folder).collect()}
    assert len(got) == 44 * places.count()
    for day in ("2026-03-01", "2026-03-02", "2026-03-29", "2026-04-13"):
        at = instant(f"{day} 12:00:00")
        raw = latest_per_key(readings.filter(F.col("ingested_at") <= at))
        gates = quality.gate_by_location(raw, rollup.daily_conditions(rollup.stage_hourly(raw)), places, at).collect()
        for g in gates:
            r = got[g.place_id, dt.date.fromisoformat(day)]
            assert (r.name, r.fresh, r.covered, r.in_range, r.gate_open, r.failed) == (
                g.name, g.fresh, g.covered, g.in_range, g.gate_open, g.failed)
    closed = {}
    for (place, _), r in sorted(got.items()):
        closed[place] = 0 if r.gate_open else closed.get(place, 0) + 1
        assert r.closed_days == closed[place]


def test_an_impossible_value_closes_the_gate_until_it_is_replaced(spark):
    good = [day_rows("A", f"2026-03-0{d}", ingested=f"2026-03-0{d} 06:00:00", run=f"r{d}") for d in range(1, 6)]
    bad = day_rows("A", "2026-03-02", temp=999.0, ingested="2026-03-02 12:00:00", run="x", hours=[5])
    late = day_rows("A", "2026-03-02", ingested="2026-03-04 12:00:00.000001", run="y", hours=[5])
    readings = spark.createDataFrame(sum(good, []) + bad * 2 + late, READINGS_SCHEMA)
    places = spark.createDataFrame([(1, "A", "UTC"), (2, "silent", None)], "place_id bigint, name string, timezone string")
    rows = gate_history(readings, places, "2026-03-01", "2026-03-05").orderBy("place_id", "report_date").collect()
    assert [r.closed_days for r in rows] == [0, 1, 2, 3, 0, 1, 2, 3, 4, 5]
    assert rows[2].failed == ["value_ranges"] and rows[5].failed == ["freshness", "today_present"]
