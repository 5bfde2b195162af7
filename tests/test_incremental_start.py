"""The first micro-batch of the incremental refresh writes the raw table once."""

from daybrief.plans import streams
from daybrief.sources import store
from tests.rows import PAYLOAD_SCHEMA, READINGS_SCHEMA, day_rows, ts


def test_start_is_merged_with_the_first_payloads(spark, tmp_path, monkeypatch):
    spark.createDataFrame(day_rows("A", "2026-03-01"), READINGS_SCHEMA).write.parquet(str(tmp_path / "readings.parquet"))
    # A forecast document made up for the test.
    body = '{"hourly": {"time": ["2026-03-01T05:00"], "temperature_2m": [7.5]}}'
    payload = [(1, "run-p", "A", "weather", ts("2026-02-01 00:00:00"), body)]
    spark.createDataFrame(payload, PAYLOAD_SCHEMA).write.parquet(str(tmp_path / "payloads.parquet"))
    whole, write = [], store.write_full
    monkeypatch.setattr(store, "write_full", lambda df, path, *a, **k: (whole.append(path), write(df, path, *a, **k)))
    got = {r.valid_at.hour: r.temperature_c for r in streams.incremental_refresh(spark, str(tmp_path)).collect()}
    assert got == {h: 7.5 if h == 5 else 20.0 for h in range(24)}
    assert not [path for path in whole if path.endswith("raw_weather_hourly")]
