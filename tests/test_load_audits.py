"""Audits of loads bring the rows of a load together once."""

from daybrief.operators.audits import load_quality
from daybrief.operators.merge import contract_violations
from tests.rows import READINGS_SCHEMA, day_rows


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_contract_check_shuffles_before_it_aggregates(spark):
    rows = spark.createDataFrame(day_rows("A", "2026-03-01") * 2 + day_rows("A", "2026-03-01", temp=1.0, hours=[4]), READINGS_SCHEMA)
    found = contract_violations(rows)
    assert [(r.violation, r.n_rows) for r in found.collect()] == [("duplicate_key", 2)]
    assert "REPARTITION_BY_COL" in plan(found)


def test_load_quality_shuffles_loads_once(spark):
    old = day_rows("A", "2026-03-01", temp=999.0, hours=range(3))
    new = day_rows("A", "2026-03-01", ingested="2026-03-02 06:00:00", run="run-b", hours=range(2))
    result = load_quality(spark.createDataFrame(old * 2 + new, READINGS_SCHEMA))
    assert sorted((r.source_run_id, r.n_rows, r.out_of_range, r.still_out_of_range) for r in result.collect()) == [
        ("run-a", 3, 3, 1), ("run-b", 2, 0, 0),
    ]
    assert "REPARTITION_BY_COL" in plan(result)
