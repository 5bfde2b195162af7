"""Two raw tables are compared in one pass."""

from daybrief.operators.merge import compare_tables
from tests.rows import day_rows
from tests.test_restate import raw, shuffles


def test_compare_tables_counts_changes_both_ways_with_one_shuffle(spark):
    first = day_rows("A", "2026-03-01", temp=None, hours=range(3))
    changed = day_rows("A", "2026-03-01", temp=1.0, hours=[2])
    assert compare_tables(raw(spark, first), raw(spark, first)).first() == (3, 3, 0, 0, True)
    result = compare_tables(raw(spark, first), raw(spark, first[:2] + first[:1] + changed))
    assert result.first() == (3, 4, 1, 3, False)
    assert shuffles(result) == 1
