"""Audits on small tables worked out by hand."""

from daybrief.operators.audits import advice_changes, load_quality
from tests.rows import ts

READINGS = (
    "location_name string, valid_at timestamp_ntz, temperature_c double, precipitation_prob int, "
    "wind_speed_kmh double, ingested_at timestamp_ntz, source_run_id string, row_in_batch int"
)


def test_early_advice_is_what_the_place_knew_the_day_before(spark):
    # 14:00 UTC is still the day before in Tokyo, 16:00 UTC is not.
    readings = [
        ("A", ts("2026-03-02 08:00:00"), 10.0, 10, 10.0, ts("2026-03-01 14:00:00"), "r1", 0),
        ("A", ts("2026-03-02 08:00:00"), 10.0, 10, 50.0, ts("2026-03-01 16:00:00"), "r2", 0),
        ("A", ts("2026-03-01 08:00:00"), 10.0, 10, 10.0, ts("2026-03-01 14:00:00"), "r1", 1),
        ("B", ts("2026-03-02 08:00:00"), 10.0, 10, 10.0, ts("2026-03-01 14:00:00"), "r1", 2),
    ]
    places = [(1, "A", "Asia/Tokyo"), (2, "B", None)]
    got = advice_changes(
        spark.createDataFrame(readings, READINGS), spark.createDataFrame(places, "place_id bigint, name string, timezone string")
    )
    assert [tuple(r)[:1] + tuple(r)[3:] for r in got.orderBy("valid_date").collect()] == [
        (1, None, True, None, None, True, None),
        (1, True, False, True, True, True, False),
    ]


def test_a_load_is_bad_only_while_its_impossible_values_are_current(spark):
    hour, later = ts("2026-03-01 08:00:00"), ts("2026-03-01 09:00:00")
    readings = [
        ("A", hour, 999.0, 10, 10.0, ts("2026-03-01 01:00:00"), "replaced", 0),
        ("A", hour, 10.0, 10, 10.0, ts("2026-03-01 02:00:00"), "mends", 0),
        ("A", later, 10.0, 101, 10.0, ts("2026-03-01 03:00:00"), "current", 0),
        ("A", later, 10.0, 101, 10.0, ts("2026-03-01 03:00:00"), "current", 0),
    ]
    got = {r.source_run_id: r for r in load_quality(spark.createDataFrame(readings, READINGS)).collect()}
    assert {run: (r.out_of_range, r.still_out_of_range, r.bad_load) for run, r in got.items()} == {
        "replaced": (1, 0, False), "mends": (0, 0, False), "current": (1, 1, True),
    }
