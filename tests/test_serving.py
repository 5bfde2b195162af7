"""Brief outcomes and their precedence: refused before no data before served."""

import datetime as dt

from daybrief.functions.clock import instant
from daybrief.operators import quality, rollup, serving
from daybrief.operators.latest import latest_per_key
from tests.rows import READINGS_SCHEMA, day_rows, ts

AS_OF = "2026-03-02 12:00:00"
PLACES = "place_id bigint, name string, timezone string"
PROFILES = (
    "profile_id bigint, location_name string, max_bike_wind_kmh double, max_bike_precip_prob int, "
    "min_run_temp_c double, max_run_temp_c double"
)
REQUESTS = "request_id bigint, profile_id bigint, location_name string, target_date date, requested_at timestamp_ntz"


def inputs(spark):
    rows = day_rows("Good", "2026-03-02", temp=18.0, rain=45, ingested="2026-03-02 06:00:00")
    rows += day_rows("Bad", "2026-03-02", temp=999.0, ingested="2026-03-02 06:00:00")
    raw = latest_per_key(spark.createDataFrame(rows, READINGS_SCHEMA))
    mart = rollup.daily_conditions(rollup.stage_hourly(raw))
    places = spark.createDataFrame([(1, "Good", "UTC"), (2, "Bad", "UTC")], PLACES)
    profiles = spark.createDataFrame([(7, "Good", 35.0, 50, 4.0, 30.0)], PROFILES)
    gates = quality.gate_by_location(raw, mart, places, instant(AS_OF))
    return mart, places, profiles, gates


def test_precedence_and_limits(spark):
    mart, places, profiles, gates = inputs(spark)
    requests = spark.createDataFrame(
        [
            (1, None, "Good", None, ts("2026-03-02 09:00:00")),
            (2, 7, "Good", dt.date(2026, 3, 2), ts("2026-03-02 09:00:00")),
            (3, None, "Good", dt.date(1999, 1, 1), ts("2026-03-02 09:00:00")),
            (4, None, "Bad", dt.date(2026, 3, 2), ts("2026-03-02 09:00:00")),
            (5, None, "Nowhere", dt.date(2026, 3, 2), ts("2026-03-02 09:00:00")),
            (5, None, "Nowhere", dt.date(2026, 3, 2), ts("2026-03-02 09:00:00")),
            (6, 99, "Good", None, ts("2026-03-02 09:00:00")),
        ],
        REQUESTS,
    )
    out = {r.request_id: r for r in serving.morning_brief(requests, profiles, places, mart, gates).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6]
    assert out[1].status == "served" and out[1].day == dt.date(2026, 3, 2)
    assert out[1].bike_line == "  NO   bike to work?          45% rain at commute time"
    assert out[2].bike_line == "  YES  bike to work?          45% rain, wind 5.0 km/h"
    assert out[6].bike_line == out[1].bike_line
    assert out[1].heading == "Good — Monday 02 March 2026" and out[1].temp_max_c == 18.0
    assert out[3].status == "no_data" and out[3].heading is None and out[3].bike_line is None
    assert out[4].status == "refused" and out[4].temp_min_c is None
    assert out[5].status == "refused" and out[5].day == dt.date(2026, 3, 2)
    counts = {(r.location_name, r.status): r.n_requests for r in serving.brief_outcomes(
        serving.morning_brief(requests, profiles, places, mart, gates)).collect()}
    assert counts == {("Good", "served"): 3, ("Good", "no_data"): 1, ("Bad", "refused"): 1, ("Nowhere", "refused"): 1}


def test_profile_page_uses_its_own_day_and_limits(spark):
    mart, places, profiles, gates = inputs(spark)
    page = serving.profile_pages(profiles, places, mart, gates, instant(AS_OF)).first()
    assert (page.profile_id, page.day, page.status) == (7, dt.date(2026, 3, 2), "served")
    assert page.bike_line.startswith("  YES")
