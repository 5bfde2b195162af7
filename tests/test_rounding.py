"""Exact one-decimal rounding: means from integer millionths, halves away from zero."""

import pytest
from pyspark.sql import functions as F

from daybrief.functions.numbers import fmt1, max1, mean1, round1


@pytest.mark.parametrize(
    "values, expected",
    [
        ([0.05, 0.15], 0.1),
        ([0.25], 0.3),
        ([-0.25], -0.3),
        ([1.0, 1.1], 1.1),
        ([-1.0, -1.1], -1.1),
        ([16.9, 17.0, 17.0, 17.0], 17.0),
        ([2.0, 2.1, 2.1, 2.1], 2.1),
        ([float("nan"), 3.0], 3.0),
        ([None, 4.4], 4.4),
    ],
)
def test_mean_rounds_exactly(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert df.agg(mean1(F.col("x"))).first()[0] == expected


def test_mean_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    assert df.agg(mean1(F.col("x"))).first()[0] is None


@pytest.mark.parametrize("value, expected", [(35.04, 35.0), (35.05, 35.1), (-35.05, -35.1), (0.0, 0.0), (2.25, 2.3)])
def test_round1_half_away(spark, value, expected):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(round1(F.col("x"))).first()[0] == expected


def test_max_skips_nan(spark):
    df = spark.createDataFrame([(float("nan"),), (12.34,)], "x double")
    assert df.agg(max1(F.col("x"))).first()[0] == 12.3


def test_format_keeps_null(spark):
    df = spark.createDataFrame([(None,), (35.0,)], "x double")
    assert [r[0] for r in df.select(fmt1(F.col("x"))).collect()] == [None, "35.0"]


def test_extremes_are_rounded_once_and_large_values_stay(spark):
    df = spark.createDataFrame([(35.0499999,), (-3.0,)], "x double")
    assert df.agg(max1(F.col("x"))).first()[0] == 35.0
    large = spark.createDataFrame([(1e13,), (3e13,)], "x double")
    assert tuple(large.agg(max1(F.col("x")), mean1(F.col("x"))).first()) == (3e13, 2e13)
