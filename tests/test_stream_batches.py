"""Micro-batches are merged as they are read: no task has to hold a cached copy of its input."""

import pytest

from daybrief.plans import streams
from daybrief.sources import store
from daybrief.streaming import jobs, state
from tests.rows import READINGS_SCHEMA, day_rows


@pytest.mark.parametrize("query", ["stream_raw_merge", "stream_daily_conditions"])
def test_micro_batch_is_not_cached(spark, tmp_path, monkeypatch, query):
    log = day_rows("A", "2026-03-01") + day_rows("A", "2026-03-01", temp=3.0, ingested="2026-03-02 06:00:00", run="run-b")
    spark.createDataFrame(log, READINGS_SCHEMA).write.parquet(str(tmp_path / "readings.parquet"))
    cached, merge = [], state.merge_raw

    def noted(session, ws, rows, tag):
        levels = rows.storageLevel
        cached.append(levels.useMemory or levels.useDisk)
        merge(session, ws, rows, tag)

    monkeypatch.setattr(jobs.state, "merge_raw", noted)
    assert getattr(streams, query)(spark, str(tmp_path)).count() == (24 if query == "stream_raw_merge" else 1)
    assert cached == [False]


def test_large_micro_batch_is_merged_by_more_tasks(spark, tmp_path, monkeypatch):
    places = [row for n in range(20) for row in day_rows(f"P{n}", "2026-03-01")]
    spark.createDataFrame(places, READINGS_SCHEMA).write.parquet(str(tmp_path / "readings.parquet"))
    monkeypatch.setattr(store, "TASK_ROWS", 24, raising=False)
    tasks, rewrite = [], store.rewrite_partitions

    def noted(session, content, touched, path, *args, **kwargs):
        tasks.append(content.rdd.getNumPartitions())
        rewrite(session, content, touched, path, *args, **kwargs)

    monkeypatch.setattr(store, "rewrite_partitions", noted)
    assert streams.stream_raw_merge(spark, str(tmp_path)).count() == 480
    # One task for each 24 rows, though the session has 8 shuffle partitions.
    assert tasks == [21]
