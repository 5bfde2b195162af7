"""The daily jobs read and move each row no more often than they need to."""

from daybrief.operators import quality
from daybrief.plans import ingest, jobs
from daybrief.sources import store
from tests.rows import PAYLOAD_SCHEMA, RAW_SCHEMA, READINGS_SCHEMA, day_rows, ts


def test_load_onto_a_long_log_is_merged_by_more_tasks(spark, tmp_path, monkeypatch):
    log = spark.createDataFrame([r for n in range(20) for r in day_rows(f"P{n}", "2026-03-01")], READINGS_SCHEMA)
    batch = spark.createDataFrame([r[:7] for r in day_rows("P0", "2026-03-01", temp=3.0)], RAW_SCHEMA)
    monkeypatch.setattr(store, "TASK_ROWS", 24, raising=False)
    tasks, write = [], store.write_full

    def noted(df, *args, **kwargs):
        tasks.append(df.rdd.getNumPartitions())
        write(df, *args, **kwargs)

    monkeypatch.setattr(store, "write_full", noted)
    assert jobs.write_restated(log, batch, str(tmp_path / "raw")) == 24
    assert tasks == [22]
    assert jobs.read_raw(spark, str(tmp_path / "raw")).count() == 480


def test_daily_refresh_sums_up_the_raw_table_once(spark, tmp_path, monkeypatch):
    limits = "max_bike_wind_kmh double, max_bike_precip_prob int, min_run_temp_c double, max_run_temp_c double"
    tables = {
        "readings": (day_rows("A", "2026-04-13", ingested="2026-04-13 06:00:00"), READINGS_SCHEMA),
        "payloads": ([], PAYLOAD_SCHEMA),
        "places": ([(1, "A", "UTC")], "place_id bigint, name string, timezone string"),
        "profiles": ([], f"profile_id bigint, location_name string, {limits}"),
        "brief_requests": (
            [(1, "A", ts("2026-04-13 07:00:00"), None, None)],
            "request_id bigint, location_name string, requested_at timestamp_ntz, target_date date, profile_id bigint",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    profiles, profile = [], quality.key_profile
    monkeypatch.setattr(quality, "key_profile", lambda raw: profiles.append(1) or profile(raw))
    assert [r.status for r in ingest.daily_refresh(spark, str(tmp_path)).collect()] == ["served"]
    assert profiles == [1]
