"""Loads on top of a readings log."""

from daybrief.operators.latest import latest_per_key
from daybrief.operators.merge import restate, upsert
from tests.rows import RAW_SCHEMA, READINGS_SCHEMA, day_rows


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def raw(spark, rows):
    return spark.createDataFrame([r[:7] for r in rows], RAW_SCHEMA)


def test_restate_merges_onto_the_newest_rows_with_one_shuffle(spark):
    newer = day_rows("A", "2026-03-01", temp=3.0, ingested="2026-03-02 06:00:00", run="run-b", hours=range(12))
    log = spark.createDataFrame(newer + day_rows("A", "2026-03-01") + day_rows("B", "2026-03-01"), READINGS_SCHEMA)
    # Older than the log and without values; a load replaces whole rows all the same.
    batch = raw(spark, day_rows("A", "2026-03-01", temp=None, ingested="2026-01-01 00:00:00", run="run-c", hours=[0, 20]))
    got = restate(log, batch)
    expected = upsert(latest_per_key(log), batch)
    assert sorted(map(str, got.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))
    assert shuffles(got) == 1
