"""Properties: replaying loads one by one with the keyed upsert equals resolving the whole log."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybrief import weather
from daybrief.operators.latest import latest_by, latest_per_key
from daybrief.operators.merge import upsert
from tests.compare import norm
from tests.rows import RAW_SCHEMA, READINGS_SCHEMA

BASE = dt.datetime(2026, 3, 1)
LOCATIONS = ["A", "a", "A "]

load = st.tuples(
    st.integers(0, 2),  # ingest hour (ties between loads are allowed)
    st.lists(
        st.tuples(
            st.sampled_from(LOCATIONS),
            st.integers(0, 3),
            st.one_of(st.none(), st.floats(-70, 70, allow_nan=False)),
        ),
        min_size=0,
        max_size=6,
    ),
)


def readings_rows(loads):
    rows = []
    for run, (hour, items) in enumerate(loads):
        for pos, (place, h, temp) in enumerate(items):
            rows.append((place, BASE + dt.timedelta(hours=h), temp, 10, 5.0, BASE + dt.timedelta(hours=hour), f"r{run}", pos))
    return rows


def normalised(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(load, min_size=1, max_size=4))
def test_sequential_upserts_equal_latest_per_key(spark, loads):
    df = spark.createDataFrame(readings_rows(loads), READINGS_SCHEMA)
    target = spark.createDataFrame([], RAW_SCHEMA)
    order = sorted(range(len(loads)), key=lambda i: (loads[i][0], f"r{i}"))
    for i in order:
        batch = latest_by(df.filter(F.col("source_run_id") == f"r{i}"), weather.KEY, [F.col("row_in_batch").desc()])
        target = upsert(target, batch.select(*weather.RAW_COLUMNS))
    assert normalised(target) == normalised(latest_per_key(df))
    assert normalised(upsert(target, target)) == normalised(target)
