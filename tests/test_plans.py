"""Physical plans keep the shape the design relies on."""

import re

from daybrief.operators.merge import upsert
from daybrief.plans import ingest, marts, quality


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|SinglePartition|RoundRobinPartitioning|rangepartitioning)", plan))


def test_mart_is_one_window_shuffle_and_one_aggregate_shuffle(spark, small):
    plan = executed(marts.daily_conditions(spark, small))
    assert shuffles(plan) == 2
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small):
    df = marts.distinct_locations(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "readings" in line]
    assert scans and all("wind_speed_kmh" not in s and "precipitation_prob" not in s for s in scans)


def test_filters_reach_the_scan(spark, small):
    plan = upsert(*ingest.restated_batch(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ingested_at), LessThan(ingested_at" in plan
    assert "PushedFilters: [IsNotNull(ingested_at), GreaterThanOrEqual(ingested_at" in plan


def test_report_reads_the_raw_table_once(spark, small):
    plan = executed(quality.quality_checks(spark, small))
    assert "FileScan parquet" not in plan
    assert shuffles(plan) <= 4


def test_payloads_are_parsed_once_per_row(spark, small):
    plan = executed(ingest.flatten_payload(spark, small))
    filters = [line for line in plan.splitlines() if line.strip().startswith(("+- Filter", "Filter"))]
    assert all("from_json" not in f for f in filters)


def test_archive_retry_reads_only_the_batch_days(spark, small, tmp_path):
    from pyspark.sql import functions as F

    from daybrief.sources import payloads as ps
    from daybrief.sources.tables import read_table

    path = str(tmp_path / "archive")
    p = read_table(spark, small, "payloads")
    ps.archive(spark, p, path)
    day = F.to_date("fetched_at")
    retried = p.filter(day == p.select(F.min(day)).first()[0])
    batch = ps.distinct_payloads(retried).select(*ps.PAYLOAD_COLUMNS, day.alias("ingest_date"))
    existing = ps.read_archive(spark, path).join(
        batch.select(*ps.ARCHIVE_PARTITIONS).distinct(), ps.ARCHIVE_PARTITIONS, "left_semi"
    )
    plan = executed(batch.join(existing.select("payload_id"), "payload_id", "left_anti"))
    assert "dynamicpruningexpression" in plan


def test_restating_reports_the_merged_rows(spark, small, capsys):
    _, batch = ingest.restated_batch(spark, small)
    ingest.upsert_restate(spark, small)
    assert capsys.readouterr().out == f"merged {batch.count()} restated rows\n"
