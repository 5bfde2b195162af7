"""Small hand-built inputs for operator tests."""

import datetime as dt

READINGS_SCHEMA = (
    "location_name string, valid_at timestamp_ntz, temperature_c double, precipitation_prob int, "
    "wind_speed_kmh double, ingested_at timestamp_ntz, source_run_id string, row_in_batch int"
)
RAW_SCHEMA = (
    "location_name string, valid_at timestamp_ntz, temperature_c double, precipitation_prob int, "
    "wind_speed_kmh double, ingested_at timestamp_ntz, source_run_id string"
)
PAYLOAD_SCHEMA = "payload_id bigint, run_id string, location_name string, source string, fetched_at timestamp_ntz, body string"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day_rows(place, day, temp=20.0, rain=10, wind=5.0, ingested="2026-03-01 06:00:00", run="run-a", hours=range(24)):
    """Readings for the given hours of one local day."""
    rows = []
    for i, h in enumerate(hours):
        rows.append((place, ts(f"{day} {h:02d}:00:00"), temp, rain, wind, ts(ingested), run, i))
    return rows
