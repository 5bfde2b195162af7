"""Forecast documents are read with as little work as possible."""

import datetime as dt
import json

from daybrief.operators import flatten
from tests.rows import PAYLOAD_SCHEMA


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_times_of_a_document_are_read_once(spark):
    # A forecast made up for this test.
    body = json.dumps({"hourly": {"time": ["2026-03-01T00:00", "2026-03-01T01:00"], "temperature_2m": [1.5, "2.5"]}})
    payload = (1, "run-a", "A", "weather", dt.datetime(2026, 3, 1), body)
    validated = flatten.validate(spark.createDataFrame([payload], PAYLOAD_SCHEMA))
    assert plan(validated).count("transform(") == 1
    rows = flatten.flatten(validated.localCheckpoint())
    assert "make_timestamp" not in plan(rows)
    assert [(r.valid_at.hour, r.temperature_c) for r in rows.orderBy("position").collect()] == [(0, 1.5), (1, None)]
