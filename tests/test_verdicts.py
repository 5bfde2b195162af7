"""Verdict rules, reasons and rendering at and around their limits."""

import pytest

from daybrief import weather
from daybrief.operators.verdicts import Limits, verdict_lines, with_verdicts

MART = (
    "location_name string, valid_date date, commute_precip_prob_max int, commute_wind_max_kmh double, "
    "daylight_temp_avg_c double, daylight_precip_prob_max int"
)


def verdicts(spark, rain, wind, temp, day_rain=10, limits=None):
    import datetime as dt

    df = spark.createDataFrame([("A", dt.date(2026, 3, 1), rain, wind, temp, day_rain)], MART)
    return with_verdicts(df, limits or Limits.literal(), weather.MART_KEY).first()


def test_good_day(spark):
    r = verdicts(spark, 10, 12.0, 18.0)
    assert (r.bike_ok, r.bike_reasons) == (True, ["10% rain, wind 12.0 km/h"])
    assert (r.run_ok, r.run_reasons) == (True, ["18.0°C, 10% rain"])


@pytest.mark.parametrize(
    "rain, wind, ok, reasons",
    [
        (41, 10.0, False, ["41% rain at commute time"]),
        (10, 40.0, False, ["gusts to 40.0 km/h"]),
        (40, 35.0, True, ["40% rain, wind 35.0 km/h"]),
        (90, 50.0, False, ["90% rain at commute time", "gusts to 50.0 km/h"]),
        (None, None, True, ["0% rain, wind 0.0 km/h"]),
    ],
)
def test_bike_limits(spark, rain, wind, ok, reasons):
    r = verdicts(spark, rain, wind, 18.0)
    assert (r.bike_ok, r.bike_reasons) == (ok, reasons)


@pytest.mark.parametrize(
    "temp, ok, reasons",
    [(3.0, False, ["only 3.0°C"]), (31.0, False, ["31.0°C is brutal"]), (4.0, True, ["4.0°C, 10% rain"]),
     (None, True, ["None°C, 10% rain"])],
)
def test_run_limits(spark, temp, ok, reasons):
    r = verdicts(spark, 0, 0.0, temp)
    assert (r.run_ok, r.run_reasons) == (ok, reasons)


def test_inverted_profile_limits_fire_both_rules(spark):
    limits = Limits.literal(weather.Thresholds(min_run_temp_c=25.0, max_run_temp_c=10.0))
    r = verdicts(spark, 0, 0.0, 18.0, limits=limits)
    assert r.run_reasons == ["only 18.0°C", "18.0°C is brutal"] and r.run_ok is False


def test_rendered_lines(spark):
    import datetime as dt

    df = spark.createDataFrame([("A", dt.date(2026, 3, 1), 39, 20.6, 19.4, 51)], MART)
    r = verdict_lines(df, Limits.literal(), weather.MART_KEY).first()
    assert r.bike_line == "  YES  bike to work?          39% rain, wind 20.6 km/h"
    assert r.run_line == "  YES  run outside?           19.4°C, 51% rain"
