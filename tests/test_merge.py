"""Keyed upsert, latest row per key, and the write contract."""

from pyspark.sql import Observation

from daybrief.operators.latest import latest_per_key
from daybrief.operators.merge import contract_violations, upsert
from tests.compare import norm
from tests.rows import READINGS_SCHEMA, RAW_SCHEMA, day_rows, ts


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_restate_replaces_whole_rows_and_keeps_other_keys(spark):
    t = raw(spark, [("A", ts("2026-03-01 00:00:00"), 20.0, 10, 5.0, ts("2026-03-01 06:00:00"), "r1"),
                    ("A", ts("2026-03-01 01:00:00"), 20.0, 10, 5.0, ts("2026-03-01 06:00:00"), "r1")])
    b = raw(spark, [("A", ts("2026-03-01 00:00:00"), 31.5, None, 7.0, ts("2026-03-02 06:00:00"), "r2")])
    seen = Observation("m")
    out = {r.valid_at.hour: r for r in upsert(t, b, seen).collect()}
    assert out[0].temperature_c == 31.5 and out[0].precipitation_prob is None and out[0].source_run_id == "r2"
    assert out[1].temperature_c == 20.0
    assert seen.get["batch_rows"] == 1


def test_empty_batch_is_a_no_op(spark):
    t = raw(spark, [("A", ts("2026-03-01 00:00:00"), 20.0, 10, 5.0, ts("2026-03-01 06:00:00"), "r1")])
    assert upsert(t, raw(spark, []), None).collect() == t.collect()


def test_latest_per_key_order_and_exact_names(spark):
    rows = [
        ("A", ts("2026-03-01 00:00:00"), 1.0, 1, 1.0, ts("2026-03-01 06:00:00"), "r1", 0),
        ("A", ts("2026-03-01 00:00:00"), 2.0, 2, 2.0, ts("2026-03-02 06:00:00"), "r0", 0),
        ("A", ts("2026-03-01 00:00:00"), 3.0, 3, 3.0, ts("2026-03-02 06:00:00"), "r0", 5),
        ("A", ts("2026-03-01 00:00:00"), None, None, None, ts("2026-03-02 06:00:00"), "r0", 4),
        ("a", ts("2026-03-01 00:00:00"), 9.0, 9, 9.0, ts("2026-03-01 06:00:00"), "r1", 0),
        ("A ", ts("2026-03-01 00:00:00"), 8.0, 8, 8.0, ts("2026-03-01 06:00:00"), "r1", 0),
    ]
    df = spark.createDataFrame(rows + rows[:2], READINGS_SCHEMA)
    out = {r.location_name: r.temperature_c for r in latest_per_key(df).collect()}
    assert out == {"A": 3.0, "a": 9.0, "A ": 8.0}


def test_latest_does_not_depend_on_partitioning(spark, odd):
    from daybrief.sources.tables import read_table

    r = read_table(spark, odd, "readings")
    a = latest_per_key(r).collect()
    b = latest_per_key(r.repartition(13).sortWithinPartitions("row_in_batch")).collect()

    def normalised(rows):
        return sorted((tuple(norm(v) for v in row) for row in rows), key=str)

    assert normalised(a) == normalised(b)


def test_contract_violations(spark):
    rows = day_rows("A", "2026-03-01", hours=[0, 1]) + [
        ("A", ts("2026-03-01 01:00:00"), 25.0, 10, 5.0, ts("2026-03-01 06:00:00"), "run-a", 9),
        ("A", ts("2026-03-01 01:00:00"), 25.0, 10, 5.0, ts("2026-03-01 06:00:00"), "run-a", 9),
        (None, ts("2026-03-01 02:00:00"), 25.0, 10, 5.0, ts("2026-03-01 06:00:00"), "run-a", 10),
    ]
    out = sorted((r.violation, r.location_name, r.n_rows) for r in contract_violations(spark.createDataFrame(rows, READINGS_SCHEMA)).collect())
    assert out == [("duplicate_key", "A", 2), ("null_key", None, 1)]
