"""Flattening forecast documents: alignment by position, ragged arrays, failures and quarantine."""

import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from daybrief import weather
from daybrief.functions.clock import known_zone, local_wall_clock, strict_hour
from daybrief.operators import flatten
from daybrief.sources import payloads as payload_source
from tests.rows import PAYLOAD_SCHEMA, ts


def payloads(spark, *bodies):
    rows = [(i, f"run-{i}", "Lugar", "weather", ts(f"2026-03-0{1 + i % 8} 06:00:00"), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def doc(times, temps=None, rain=None, wind=None, **extra):
    hourly = {"time": times}
    if temps is not None:
        hourly["temperature_2m"] = temps
    if rain is not None:
        hourly["precipitation_probability"] = rain
    if wind is not None:
        hourly["wind_speed_10m"] = wind
    return json.dumps({"latitude": 1.0, "longitude": 2.0, "timezone": "UTC", "hourly": hourly, **extra})


def flat(spark, *bodies):
    rows = flatten.flatten(flatten.validate(payloads(spark, *bodies))).orderBy("payload_id", "position").collect()
    return [(r.position, r.valid_at, r.temperature_c, r.precipitation_prob, r.wind_speed_kmh) for r in rows]


def test_three_full_arrays_align_by_position(spark):
    body = doc(["2026-07-28T00:00", "2026-07-28T01:00"], [20.5, 21.0], [10, 20], [5.0, 6.5])
    assert flat(spark, body) == [
        (0, ts("2026-07-28 00:00:00"), 20.5, 10, 5.0),
        (1, ts("2026-07-28 01:00:00"), 21.0, 20, 6.5),
    ]


def test_ragged_arrays_give_nulls_and_surplus_is_ignored(spark):
    body = doc(["2026-07-28T00:00", "2026-07-28T01:00"], [20.5], None, [5.0, 6.0, 7.0])
    assert flat(spark, body) == [
        (0, ts("2026-07-28 00:00:00"), 20.5, None, 5.0),
        (1, ts("2026-07-28 01:00:00"), None, None, 6.0),
    ]


def test_null_elements_and_rain_rounding(spark):
    body = doc(["2026-07-28T00:00", "2026-07-28T01:00", "2026-07-28T02:00"], [None, 1.0, 2.0], [20.0, 40.5, None], [1.0, None, 2.0])
    assert flat(spark, body) == [
        (0, ts("2026-07-28 00:00:00"), None, 20, 1.0),
        (1, ts("2026-07-28 01:00:00"), 1.0, 41, None),
        (2, ts("2026-07-28 02:00:00"), 2.0, None, 2.0),
    ]


def test_empty_payloads_give_no_rows_and_no_failure(spark):
    p = payloads(spark, "{}", json.dumps({"hourly": {}}), json.dumps({"hourly": {"time": []}}))
    v = flatten.validate(p)
    assert flatten.flatten(v).count() == 0
    assert flatten.quarantine(v).count() == 0


@pytest.mark.parametrize(
    "bad",
    ["2026-13-01T00:00", "2026-03-01T00:00-03:00", "", "2026-02-30T01:00", "2026-03-01 00:00", "2026-03-01T24:00", None],
)
def test_bad_time_fails_the_whole_payload(spark, bad):
    # Corrupted time elements, made up for the test.
    body = doc(["2026-03-01T00:00", bad, "also bad"], [1.0, 2.0, 3.0])
    v = flatten.validate(payloads(spark, body))
    assert flatten.flatten(v).count() == 0
    q = flatten.quarantine(v).collect()
    assert [(r.reason, r.bad_value) for r in q] == [("bad_timestamp", bad)]


def test_malformed_json_is_quarantined(spark):
    # Truncated and non-object bodies, made up for the test.
    p = payloads(spark, '{"hourly": {"time": ["2026-03-01T00:00"', "[1, 2]", "", "null")
    q = flatten.quarantine(flatten.validate(p)).collect()
    assert sorted((r.payload_id, r.reason, r.bad_value) for r in q) == [(i, "malformed_json", None) for i in range(4)]


def test_scan_keeps_corrupt_body_visible(spark):
    # A corrupted body, made up for the test.
    p = payloads(spark, "{not json", doc(["2026-03-01T00:00"], [20.0]))
    rows = {r.payload_id: r for r in payload_source.scan(p).collect()}
    assert rows[0].parsed is False and rows[0].corrupt_body == "{not json" and rows[0].n_time == 0
    assert rows[1].parsed is True and rows[1].corrupt_body is None and rows[1].n_time == 1
    assert rows[1].temperature_2m == [20.0] and rows[1].precipitation_probability is None


def test_shape_audit(spark):
    p = payloads(spark, doc(["2026-03-01T00:00", "2026-03-01T01:00"], [1.0, None], None, [1.0, 2.0, 3.0]), "{}")
    rows = {r.payload_id: r for r in flatten.shape_audit(flatten.validate(p)).collect()}
    r = rows[0]
    assert (r.n_time, r.n_temperature, r.n_precipitation, r.n_wind, r.ragged, r.null_elements) == (2, 2, None, 3, True, 1)
    e = rows[1]
    assert (e.n_time, e.n_temperature, e.ragged, e.null_elements) == (None, None, False, 0)


def _python_flatten(pdf: pd.DataFrame) -> set:
    """A brute-force flatten with the json module, for comparison."""
    import datetime as dt
    import re

    out = set()
    for pid, body in zip(pdf.payload_id, pdf.body):
        try:
            d = json.loads(body)
        except ValueError:
            continue
        if not isinstance(d, dict):
            continue
        h = d.get("hourly") or {}
        times = h.get("time") or []
        ok = True
        parsed = []
        for t in times:
            if not isinstance(t, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}", t):
                ok = False
                break
            try:
                parsed.append(dt.datetime.strptime(t, "%Y-%m-%dT%H:%M"))
            except ValueError:
                ok = False
                break
        if not ok:
            continue

        def at(name, i):
            a = h.get(name) or []
            v = a[i] if i < len(a) else None
            return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)

        for i, t in enumerate(parsed):
            rain = at("precipitation_probability", i)
            rain = None if rain is None else int(math.floor(abs(rain) + 0.5) * (1 if rain >= 0 else -1))
            out.add((int(pid), i, t, at("temperature_2m", i), rain, at("wind_speed_10m", i)))
    return out


def test_flatten_matches_brute_force_on_table(spark, odd):
    from daybrief.sources.tables import read_table

    p = read_table(spark, odd, "payloads")
    spark_rows = {
        (r.payload_id, r.position, r.valid_at, r.temperature_c, r.precipitation_prob, r.wind_speed_kmh)
        for r in flatten.flatten(flatten.validate(p)).collect()
    }
    pdf = p.dropDuplicates(["payload_id"]).select("payload_id", "body").toPandas()
    assert spark_rows == _python_flatten(pdf)


def test_wrongly_typed_values_become_null_without_failing_the_payload(spark):
    # A latitude given as text and a word inside a numeric array, made up for the test.
    body = json.dumps(
        {"latitude": "north", "hourly": {"time": ["2026-03-01T00:00", "2026-03-01T01:00"], "temperature_2m": ["warm", 3.5]}}
    )
    p = payloads(spark, body)
    assert flat(spark, body) == [
        (0, ts("2026-03-01 00:00:00"), None, None, None),
        (1, ts("2026-03-01 01:00:00"), 3.5, None, None),
    ]
    row = payload_source.scan(p).first()
    assert row.parsed is True and row.latitude is None and row.temperature_2m == [None, 3.5]
    audit = flatten.shape_audit(flatten.validate(p)).first()
    assert audit.null_elements == 0 and audit.ragged is True


def test_documents_read_from_files(spark, tmp_path):
    from pyspark.sql import functions as F

    folder = tmp_path / "docs"
    folder.mkdir()
    (folder / "a.json").write_text(doc(["2026-03-01T00:00"], [1.5]), encoding="utf-8")
    (folder / "b.json").write_text(json.dumps({"hourly": {"time": ["2026-03-01T01:00"], "temperature_2m": [2.5]}}, indent=2))
    files = payload_source.scan_files(spark, str(folder))
    rows = files.select(F.element_at(F.split("file_path", "/"), -1).alias("f"), "body").collect()
    assert sorted(r.f for r in rows) == ["a.json", "b.json"]
    parsed = payload_source.parse(files).select(payload_source.numbers(F.col("doc.hourly.temperature_2m")).alias("t"))
    assert sorted(r.t[0] for r in parsed.collect()) == [1.5, 2.5]


def test_times_with_a_trailing_newline_and_offsets_as_zones_are_not_accepted(spark):
    df = spark.createDataFrame([("2026-03-01T05:00", "Europe/Madrid"), ("2026-03-01T05:00\n", "UTC+3"), ("x", "+02:00")], "t string, z string")
    got = df.select(strict_hour(F.col("t"), weather.HOUR_PATTERN).isNotNull(), known_zone(F.col("z"))).collect()
    assert [tuple(r) for r in got] == [(True, "Europe/Madrid"), (False, None), (False, None)]


def test_zone_names_are_those_of_the_public_database(spark):
    names = ["EST", "MST", "HST", "ROC", "UCT", "Asia/Kolkata", "UT", "PST", "Mars/Base", "", None]
    noon = F.lit("2026-04-13 12:00:00").cast("timestamp_ntz")
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, z string")
    hours = [r[0] for r in df.orderBy("i").select(F.hour(local_wall_clock(noon, F.col("z")))).collect()]
    assert hours == [7, 5, 2, 20, 12, 17, None, None, None, None, None]


def test_a_repeated_key_keeps_its_last_value(spark):
    # Documents with keys given twice, made up for the test.
    hourly = '{"time": ["x"], "temperature_2m": [1], "time": ["2026-03-01T00:00"], "temperature_2m": [2]}'
    body = '{"hourly": {"time": ["y"]}, "hourly": ' + hourly + "}"
    assert [row[2:] for row in flat(spark, body)] == [(2.0, None, None)]


def test_values_of_another_json_type_are_null_and_load_the_rest(spark):
    # Numbers in quotes, a numeric zone and fields that are no arrays, made up for the test.
    times = ["2026-03-01T00:00", "2026-03-01T01:00", "2026-03-01T02:00"]
    body = doc(times, ["12.5", "Infinity", True], "none", [1, 2.5, 1e1], timezone=3)
    assert [row[2:] for row in flat(spark, body)] == [(None, None, 1.0), (None, None, 2.5), (None, None, 10.0)]
    rows = {r.payload_id: r for r in payload_source.scan(payloads(spark, body, '{"hourly": "none", "latitude": "1"}')).collect()}
    assert rows[0].timezone is None and rows[0].precipitation_probability is None and rows[0].n_time == 3
    assert rows[1].parsed and rows[1].latitude is None and rows[1].hourly_time is None and rows[1].n_time == 0


def test_only_a_whole_json_object_is_a_document(spark):
    # Single quotes and text behind the object, made up for the test.
    p = payloads(spark, "{'hourly': {}}", '{"hourly": {}} and more', '{"hourly": {}} {}', ' {"hourly": {}}\n')
    assert [r.parsed for r in payload_source.scan(p).orderBy("payload_id").collect()] == [False, False, False, True]
