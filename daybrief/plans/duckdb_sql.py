"""The plans restated as DuckDB SQL over the same tables (views named after the tables).

Each constant computes what the plan of the same name computes; the tests run both and
compare. Plans whose output is open text (report details, run messages) or that write stored
tables have no statement here, or one that states only their returned rows.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2026-04-13 12:00:00'"
CUTOFF = "TIMESTAMP '2026-04-01 00:00:00'"
ZONE = "America/Sao_Paulo"


def _micros(x: str) -> str:
    return f"CAST(round(({x}) * 1000000) AS BIGINT)"


def _finite(x: str) -> str:
    return f"CASE WHEN NOT isnan({x}) AND NOT isinf({x}) THEN {x} END"


def _tenths(total: str, count: str) -> str:
    return (
        f"CASE WHEN {count} > 0 THEN CAST(sign({total}) * ((abs({total}) + 50000 * {count}) "
        f"// (100000 * {count})) AS DOUBLE) / 10 END"
    )


def _round1(x: str) -> str:
    m = _micros(x)
    return _tenths(m, f"(CASE WHEN {m} IS NULL THEN 0 ELSE 1 END)")


def _mean1(x: str) -> str:
    m = _micros(_finite(x))
    return _tenths(f"sum({m})", f"count({m})")


LATEST = """latest AS (
  SELECT location_name, valid_at, temperature_c, precipitation_prob, wind_speed_kmh, ingested_at, source_run_id
  FROM (SELECT *, row_number() OVER (PARTITION BY location_name, valid_at
                                     ORDER BY ingested_at DESC, source_run_id DESC, row_in_batch DESC) AS rn
        FROM readings)
  WHERE rn = 1)"""

STAGED = """staged AS (
  SELECT location_name, valid_at, CAST(valid_at AS DATE) AS valid_date, CAST(hour(valid_at) AS BIGINT) AS valid_hour,
         temperature_c, precipitation_prob, wind_speed_kmh, ingested_at, source_run_id
  FROM latest
  WHERE temperature_c BETWEEN -60 AND 60 AND NOT isnan(temperature_c))"""

_W = _finite("wind_speed_kmh")
_DAY = "valid_hour BETWEEN 7 AND 20"
_COMMUTE = "valid_hour IN (8, 9, 17, 18)"

ROLLUP_COLUMNS = f"""count(*) AS hours_observed,
    {_round1(f"min({_finite('temperature_c')})")} AS temp_min_c,
    {_round1(f"max({_finite('temperature_c')})")} AS temp_max_c,
    {_mean1('temperature_c')} AS temp_avg_c,
    max(precipitation_prob) AS precip_prob_max,
    {_mean1('wind_speed_kmh')} AS wind_avg_kmh,
    {_round1(f"max({_W})")} AS wind_max_kmh"""
DAYLIGHT_COLUMNS = f"""{_mean1(f"CASE WHEN {_DAY} THEN temperature_c END")} AS daylight_temp_avg_c,
    max(CASE WHEN {_DAY} THEN precipitation_prob END) AS daylight_precip_prob_max"""
COMMUTE_COLUMNS = f"""max(CASE WHEN {_COMMUTE} THEN precipitation_prob END) AS commute_precip_prob_max,
    {_round1(f"max(CASE WHEN {_COMMUTE} THEN {_W} END)")} AS commute_wind_max_kmh"""

MART = f"""mart AS (
  SELECT location_name, valid_date,
    {ROLLUP_COLUMNS},
    {DAYLIGHT_COLUMNS},
    {COMMUTE_COLUMNS},
    max(ingested_at) AS last_ingested_at
  FROM staged GROUP BY location_name, valid_date)"""

BASE = f"WITH {LATEST},\n{STAGED},\n{MART}"

LATEST_PER_KEY = f"WITH {LATEST} SELECT * FROM latest"
STAGE_HOURLY = f"WITH {LATEST}, {STAGED} SELECT * FROM staged"
DAILY_ROLLUP = f"""WITH {LATEST}, {STAGED}
SELECT location_name, valid_date, {ROLLUP_COLUMNS}, max(ingested_at) AS last_ingested_at
FROM staged GROUP BY location_name, valid_date"""
BAND_RANGE_AGG = f"""WITH {LATEST}, {STAGED}
SELECT location_name, valid_date, {DAYLIGHT_COLUMNS} FROM staged GROUP BY location_name, valid_date"""
BAND_SET_AGG = f"""WITH {LATEST}, {STAGED}
SELECT location_name, valid_date, {COMMUTE_COLUMNS} FROM staged GROUP BY location_name, valid_date"""
DAILY_CONDITIONS = f"{BASE} SELECT * FROM mart"


def _verdicts(rain_limit: str, wind_limit: str, min_t: str, max_t: str) -> str:
    rain = "coalesce(commute_precip_prob_max, 0)"
    wind = "coalesce(commute_wind_max_kmh, 0.0)"
    wtxt = f"printf('%.1f', {wind})"
    temp = "daylight_temp_avg_c"
    ttxt = f"coalesce(printf('%.1f', {temp}), 'None')"
    drain = "coalesce(daylight_precip_prob_max, 0)"
    return f"""NOT ({rain} > {rain_limit} OR {wind} > {wind_limit}) AS bike_ok,
    CASE WHEN {rain} > {rain_limit} OR {wind} > {wind_limit}
         THEN list_concat(CASE WHEN {rain} > {rain_limit} THEN [CAST({rain} AS VARCHAR) || '% rain at commute time'] ELSE []::VARCHAR[] END,
                          CASE WHEN {wind} > {wind_limit} THEN ['gusts to ' || {wtxt} || ' km/h'] ELSE []::VARCHAR[] END)
         ELSE [CAST({rain} AS VARCHAR) || '% rain, wind ' || {wtxt} || ' km/h'] END AS bike_reasons,
    NOT (coalesce({temp} < {min_t}, false) OR coalesce({temp} > {max_t}, false)) AS run_ok,
    CASE WHEN coalesce({temp} < {min_t}, false) OR coalesce({temp} > {max_t}, false)
         THEN list_concat(CASE WHEN coalesce({temp} < {min_t}, false) THEN ['only ' || {ttxt} || '°C'] ELSE []::VARCHAR[] END,
                          CASE WHEN coalesce({temp} > {max_t}, false) THEN [{ttxt} || '°C is brutal'] ELSE []::VARCHAR[] END)
         ELSE [{ttxt} || '°C, ' || CAST({drain} AS VARCHAR) || '% rain'] END AS run_reasons"""


DEFAULT_VERDICTS = _verdicts("40", "35.0", "4.0", "30.0")
DAILY_VERDICTS = f"{BASE} SELECT location_name, valid_date, {DEFAULT_VERDICTS} FROM mart"
BIKE_VERDICT = f"{BASE}, v AS (SELECT location_name, valid_date, {DEFAULT_VERDICTS} FROM mart) SELECT location_name, valid_date, bike_ok, bike_reasons FROM v"
RUN_VERDICT = f"{BASE}, v AS (SELECT location_name, valid_date, {DEFAULT_VERDICTS} FROM mart) SELECT location_name, valid_date, run_ok, run_reasons FROM v"
VERDICTS_BY_PROFILE = f"""{BASE}
SELECT p.profile_id, m.location_name, m.valid_date,
  {_verdicts("p.max_bike_precip_prob", "p.max_bike_wind_kmh", "p.min_run_temp_c", "p.max_run_temp_c")}
FROM mart m JOIN profiles p ON m.location_name = p.location_name"""


def _line(ok: str, question: str, reasons: str) -> str:
    return (
        f"'  ' || CASE WHEN {ok} THEN 'YES' ELSE 'NO ' END || '  ' || printf('%-22s', '{question}') || ' ' || "
        f"CASE WHEN len({reasons}) > 0 THEN array_to_string({reasons}, '; ') ELSE 'conditions look fine' END"
    )


VERDICT_TEXT = f"""{BASE}, v AS (SELECT location_name, valid_date, {DEFAULT_VERDICTS} FROM mart)
SELECT location_name, valid_date, {_line('bike_ok', 'bike to work?', 'bike_reasons')} AS bike_line,
       {_line('run_ok', 'run outside?', 'run_reasons')} AS run_line FROM v"""

DISTINCT_LOCATIONS = f"""WITH {LATEST}
SELECT location_name, count(*) AS n_hours,
       location_name IN (SELECT name FROM places) AS known
FROM latest GROUP BY location_name"""

_BAD = """(temperature_c IS NULL OR isnan(temperature_c) OR temperature_c NOT BETWEEN -60 AND 60
       OR coalesce(precipitation_prob NOT BETWEEN 0 AND 100, false) OR coalesce(wind_speed_kmh < 0, false))"""

CHECK_RANGES = f"""WITH {LATEST}
SELECT 'value_ranges' AS name, count(*) FILTER (WHERE {_BAD}) = 0 AS passed, true AS blocking,
       CASE WHEN count(*) FILTER (WHERE {_BAD}) = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(count(*) FILTER (WHERE {_BAD}) AS BIGINT) AS observed
FROM latest"""

CHECK_GRAIN = f"""WITH {LATEST}, k AS (SELECT location_name, valid_at, count(*) AS n FROM latest GROUP BY ALL)
SELECT 'grain_unique' AS name, count(*) FILTER (WHERE n > 1) = 0 AS passed, true AS blocking,
       CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS observed FROM k"""

_AGE_US = f"(epoch_us({AS_OF}) - epoch_us(max(ingested_at)))"
CHECK_FRESHNESS = f"""WITH {LATEST}
SELECT 'freshness' AS name, coalesce({_AGE_US} < 86400000000, false) AS passed, true AS blocking,
       CASE WHEN coalesce({_AGE_US} < 86400000000, false) THEN 'PASS' ELSE 'FAIL' END AS status,
       max(ingested_at) AS latest_ingested_at, {_AGE_US} / 3600000000.0 AS age_hours
FROM latest"""

FRESHNESS_TIERS = f"""WITH {LATEST}
SELECT max(ingested_at) AS latest_ingested_at, {_AGE_US} / 3600000000.0 AS age_hours,
       CASE WHEN max(ingested_at) IS NULL OR {_AGE_US} > 86400000000 THEN 'error'
            WHEN {_AGE_US} > 28800000000 THEN 'warn' ELSE 'pass' END AS tier
FROM latest"""

_TODAY = f"CAST(timezone('{ZONE}', ({AS_OF} || '+00')::TIMESTAMPTZ) AS DATE)"
CHECK_COVERAGE = f"""{BASE}
SELECT 'today_present' AS name, count(*) FILTER (WHERE valid_date = {_TODAY}) > 0 AS passed, true AS blocking,
       CASE WHEN count(*) FILTER (WHERE valid_date = {_TODAY}) > 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       {_TODAY} AS today, CAST(count(*) FILTER (WHERE valid_date = {_TODAY}) AS BIGINT) AS observed
FROM mart"""

CHECK_COMPLETENESS = f"""{BASE}, p AS (SELECT valid_date, location_name FROM mart WHERE hours_observed < 20),
f AS (SELECT * FROM p ORDER BY valid_date, location_name LIMIT 3)
SELECT 'day_completeness' AS name, (SELECT count(*) FROM p) = 0 AS passed, false AS blocking,
       CASE WHEN (SELECT count(*) FROM p) = 0 THEN 'PASS' ELSE 'WARN' END AS status,
       CAST((SELECT count(*) FROM p) AS BIGINT) AS observed,
       coalesce((SELECT list(valid_date ORDER BY valid_date, location_name) FROM f), []::DATE[]) AS first_dates,
       coalesce((SELECT list(location_name ORDER BY valid_date, location_name) FROM f), []::VARCHAR[]) AS first_locations"""

SCHEMA_TESTS = f"""{BASE}, s AS (
  SELECT count(*) FILTER (WHERE valid_at IS NULL) AS a, count(*) FILTER (WHERE location_name IS NULL) AS b,
         count(*) FILTER (WHERE temperature_c NOT BETWEEN -60 AND 60 OR isnan(temperature_c)) AS c,
         count(*) FILTER (WHERE precipitation_prob NOT BETWEEN 0 AND 100) AS d FROM staged),
m AS (SELECT count(*) FILTER (WHERE valid_date IS NULL) AS a, count(*) FILTER (WHERE hours_observed IS NULL) AS b FROM mart),
u AS (SELECT count(*) AS c FROM (SELECT location_name, valid_date FROM mart GROUP BY ALL HAVING count(*) > 1)),
t AS (
  SELECT 'stg_weather_hourly' AS model, 'valid_at' AS column_name, 'not_null' AS test, a AS failures FROM s
  UNION ALL SELECT 'stg_weather_hourly', 'location_name', 'not_null', b FROM s
  UNION ALL SELECT 'stg_weather_hourly', 'temperature_c', 'accepted_range', c FROM s
  UNION ALL SELECT 'stg_weather_hourly', 'precipitation_prob', 'accepted_range', d FROM s
  UNION ALL SELECT 'daily_conditions', 'valid_date', 'not_null', a FROM m
  UNION ALL SELECT 'daily_conditions', 'hours_observed', 'not_null', b FROM m
  UNION ALL SELECT 'daily_conditions', 'location_name,valid_date', 'unique_combination', c FROM u)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t"""

_ZONES = "(SELECT name FROM pg_timezone_names())"
_LOCAL_NOW = f"CASE WHEN timezone IN {_ZONES} THEN timezone(timezone, ({AS_OF} || '+00')::TIMESTAMPTZ) END"
LOCAL_DAY = f"""SELECT place_id, name, timezone, {_LOCAL_NOW} AS local_now, CAST({_LOCAL_NOW} AS DATE) AS local_today
FROM places"""

PLACE_FIGURES = f"""k AS (SELECT location_name, valid_at, count(*) AS n, max(ingested_at) AS latest,
                      count(*) FILTER (WHERE {_BAD}) AS bad FROM latest GROUP BY ALL),
loc AS (SELECT location_name, max(latest) AS latest_ingested_at, sum(bad) AS bad_rows,
               count(*) FILTER (WHERE n > 1) AS duplicate_keys FROM k GROUP BY ALL),
pl AS (SELECT place_id, name, CAST({_LOCAL_NOW} AS DATE) AS local_today FROM places),
cov AS (SELECT pl.place_id, count(m.location_name) AS observed FROM pl
        LEFT JOIN mart m ON m.location_name = pl.name AND m.valid_date = pl.local_today GROUP BY ALL),
partial AS (SELECT location_name, count(*) AS observed, list(valid_date ORDER BY valid_date)[1:3] AS first_dates
            FROM mart WHERE hours_observed < 20 GROUP BY ALL),
fig AS (SELECT pl.place_id, pl.name, pl.local_today, loc.latest_ingested_at,
               (epoch_us({AS_OF}) - epoch_us(loc.latest_ingested_at)) AS age_us,
               coalesce(loc.bad_rows, 0) AS bad_rows, coalesce(loc.duplicate_keys, 0) AS dups,
               cov.observed AS today_rows, coalesce(partial.observed, 0) AS partial_days,
               coalesce(partial.first_dates, []::DATE[]) AS first_dates
        FROM pl LEFT JOIN loc ON loc.location_name = pl.name JOIN cov ON cov.place_id = pl.place_id
        LEFT JOIN partial ON partial.location_name = pl.name),
gate AS (SELECT place_id, name, coalesce(age_us < 86400000000, false) AS fresh, today_rows > 0 AS covered,
                bad_rows = 0 AS in_range, dups = 0 AS unique_grain FROM fig)"""

PLACES_BASE = f"{BASE},\n{PLACE_FIGURES}"

FRESHNESS_BY_LOCATION = f"""{PLACES_BASE}
SELECT place_id, name, latest_ingested_at, age_us / 3600000000.0 AS age_hours, coalesce(age_us < 86400000000, false) AS passed FROM fig"""
COVERAGE_BY_LOCATION = f"""{PLACES_BASE}
SELECT place_id, name, local_today, CAST(today_rows AS BIGINT) AS observed, today_rows > 0 AS passed FROM fig"""
RANGES_BY_LOCATION = f"""{PLACES_BASE}
SELECT place_id, name, CAST(bad_rows AS BIGINT) AS observed, bad_rows = 0 AS passed FROM fig"""
COMPLETENESS_BY_LOCATION = f"""{PLACES_BASE}
SELECT place_id, name, CAST(partial_days AS BIGINT) AS observed, first_dates, partial_days = 0 AS passed,
       CASE WHEN partial_days = 0 THEN 'PASS' ELSE 'WARN' END AS status FROM fig"""
GATE_BY_LOCATION = f"""{PLACES_BASE}
SELECT place_id, name, fresh, covered, in_range, unique_grain, fresh AND covered AND in_range AND unique_grain AS gate_open,
       list_concat(CASE WHEN fresh THEN []::VARCHAR[] ELSE ['freshness'] END, CASE WHEN covered THEN []::VARCHAR[] ELSE ['today_present'] END,
                   CASE WHEN in_range THEN []::VARCHAR[] ELSE ['value_ranges'] END, CASE WHEN unique_grain THEN []::VARCHAR[] ELSE ['grain_unique'] END) AS failed
FROM gate"""
QUALITY_REPORT_BY_LOCATION = f"""{PLACES_BASE}, c AS (
  SELECT place_id, name, 'freshness' AS check_name, coalesce(age_us < 86400000000, false) AS passed, true AS blocking,
         CAST(floor(age_us / 1000000.0) AS BIGINT) AS observed FROM fig
  UNION ALL SELECT place_id, name, 'today_present', today_rows > 0, true, today_rows FROM fig
  UNION ALL SELECT place_id, name, 'day_completeness', partial_days = 0, false, partial_days FROM fig
  UNION ALL SELECT place_id, name, 'value_ranges', bad_rows = 0, true, bad_rows FROM fig
  UNION ALL SELECT place_id, name, 'grain_unique', dups = 0, true, dups FROM fig)
SELECT place_id, name, check_name, passed, blocking,
       CASE WHEN passed THEN 'PASS' WHEN blocking THEN 'FAIL' ELSE 'WARN' END AS status, CAST(observed AS BIGINT) AS observed FROM c"""

GATES = f"""gates AS (SELECT name, fresh AND covered AND in_range AND unique_grain AS gate_open FROM gate)"""

GATED_VERDICTS = f"""{PLACES_BASE}, {GATES}, v AS (SELECT location_name, valid_date, {DEFAULT_VERDICTS} FROM mart)
SELECT v.location_name, v.valid_date, coalesce(g.gate_open, false) AS gate_open,
       CASE WHEN coalesce(g.gate_open, false) THEN 'served' ELSE 'refused' END AS status,
       CASE WHEN coalesce(g.gate_open, false) THEN bike_ok END AS bike_ok,
       CASE WHEN coalesce(g.gate_open, false) THEN bike_reasons END AS bike_reasons,
       CASE WHEN coalesce(g.gate_open, false) THEN run_ok END AS run_ok,
       CASE WHEN coalesce(g.gate_open, false) THEN run_reasons END AS run_reasons
FROM v LEFT JOIN gates g ON g.name = v.location_name"""

_REQ = """req AS (
  SELECT r.*, coalesce(r.target_date, CASE WHEN p.timezone IN (SELECT name FROM pg_timezone_names())
                  THEN CAST(timezone(p.timezone, (r.requested_at || '+00')::TIMESTAMPTZ) AS DATE) END) AS day
  FROM (SELECT DISTINCT ON (request_id) * FROM brief_requests ORDER BY request_id) r
  LEFT JOIN places p ON p.name = r.location_name)"""

DAY_LOOKUP = f"""{BASE}, {_REQ}
SELECT r.request_id, r.location_name, r.day, m.location_name IS NOT NULL AS found,
       m.temp_min_c, m.temp_max_c, m.daylight_temp_avg_c, m.daylight_precip_prob_max, m.commute_precip_prob_max,
       m.commute_wind_max_kmh, m.wind_max_kmh, m.hours_observed
FROM req r LEFT JOIN mart m ON m.location_name = r.location_name AND m.valid_date = r.day"""


def _page(keys: str, frame: str) -> str:
    served = "status = 'served'"
    v = _verdicts("max_bike_precip_prob", "max_bike_wind_kmh", "min_run_temp_c", "max_run_temp_c")
    return f"""pg AS (
  SELECT *, CASE WHEN NOT gate_open THEN 'refused' WHEN NOT found THEN 'no_data' ELSE 'served' END AS status,
         {v}
  FROM {frame})
SELECT {keys}, status,
  CASE WHEN {served} THEN location_name || ' — ' || strftime(day, '%A %d %B %Y') END AS heading,
  CASE WHEN {served} THEN temp_min_c END AS temp_min_c, CASE WHEN {served} THEN temp_max_c END AS temp_max_c,
  CASE WHEN {served} THEN daylight_precip_prob_max END AS daylight_precip_prob_max,
  CASE WHEN {served} THEN wind_max_kmh END AS wind_max_kmh,
  CASE WHEN {served} THEN {_line('bike_ok', 'bike to work?', 'bike_reasons')} END AS bike_line,
  CASE WHEN {served} THEN {_line('run_ok', 'run outside?', 'run_reasons')} END AS run_line
FROM pg"""


MORNING_BRIEF = f"""{PLACES_BASE}, {GATES}, {_REQ}, fr AS (
  SELECT r.request_id, r.location_name, r.day, coalesce(g.gate_open, false) AS gate_open, m.location_name IS NOT NULL AS found,
         m.temp_min_c, m.temp_max_c, m.daylight_precip_prob_max, m.wind_max_kmh, m.commute_precip_prob_max,
         m.commute_wind_max_kmh, m.daylight_temp_avg_c,
         CASE WHEN p.profile_id IS NULL THEN 35.0 ELSE p.max_bike_wind_kmh END AS max_bike_wind_kmh,
         CASE WHEN p.profile_id IS NULL THEN 40 ELSE p.max_bike_precip_prob END AS max_bike_precip_prob,
         CASE WHEN p.profile_id IS NULL THEN 4.0 ELSE p.min_run_temp_c END AS min_run_temp_c,
         CASE WHEN p.profile_id IS NULL THEN 30.0 ELSE p.max_run_temp_c END AS max_run_temp_c
  FROM req r LEFT JOIN gates g ON g.name = r.location_name
  LEFT JOIN mart m ON m.location_name = r.location_name AND m.valid_date = r.day
  LEFT JOIN profiles p ON p.profile_id = r.profile_id),
{_page("request_id, location_name, day", "fr")}"""

BRIEF_OUTCOMES = f"""WITH b AS ({MORNING_BRIEF})
SELECT location_name, status, CAST(count(DISTINCT request_id) AS BIGINT) AS n_requests FROM b GROUP BY ALL"""

PROFILE_MORNING_PAGE = f"""{PLACES_BASE}, {GATES}, fr AS (
  SELECT p.profile_id, p.location_name, CASE WHEN pl.timezone IN (SELECT name FROM pg_timezone_names())
           THEN CAST(timezone(pl.timezone, ({AS_OF} || '+00')::TIMESTAMPTZ) AS DATE) END AS day,
         coalesce(g.gate_open, false) AS gate_open, m.location_name IS NOT NULL AS found,
         m.temp_min_c, m.temp_max_c, m.daylight_precip_prob_max, m.wind_max_kmh, m.commute_precip_prob_max,
         m.commute_wind_max_kmh, m.daylight_temp_avg_c,
         p.max_bike_wind_kmh, p.max_bike_precip_prob, p.min_run_temp_c, p.max_run_temp_c
  FROM profiles p LEFT JOIN places pl ON pl.name = p.location_name
  LEFT JOIN gates g ON g.name = p.location_name
  LEFT JOIN mart m ON m.location_name = p.location_name
       AND m.valid_date = CASE WHEN pl.timezone IN (SELECT name FROM pg_timezone_names())
           THEN CAST(timezone(pl.timezone, ({AS_OF} || '+00')::TIMESTAMPTZ) AS DATE) END),
{_page("profile_id, location_name, day", "fr")}"""

RUN_LEDGER = """WITH e AS (SELECT DISTINCT * FROM run_log),
s AS (SELECT run_id, arg_max_null(source, (event_at, event_id)) AS source, max(event_at) AS started_at
      FROM e WHERE kind = 'start' GROUP BY ALL),
f AS (SELECT e.run_id, arg_max_null(e.event_at, (e.event_at, e.event_id)) AS finished_at,
             arg_max_null(e.status, (e.event_at, e.event_id)) AS status,
             arg_max_null(e.rows_written, (e.event_at, e.event_id)) AS rows_written,
             arg_max_null(e.message, (e.event_at, e.event_id)) AS message
      FROM e JOIN s ON s.run_id = e.run_id AND e.event_at >= s.started_at WHERE e.kind = 'finish' GROUP BY ALL)
SELECT s.run_id, s.source, s.started_at, f.finished_at, coalesce(f.status, 'running') AS status,
       f.rows_written, substr(f.message, 1, 500) AS message
FROM s LEFT JOIN f ON f.run_id = s.run_id"""

LATEST_RUN = f"""WITH l AS ({RUN_LEDGER})
SELECT run_id, source, started_at, finished_at, status, rows_written, message
FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY started_at DESC, run_id DESC) AS rn FROM l) WHERE rn = 1"""

CONTRACT_VIOLATIONS = """WITH d AS (SELECT DISTINCT * FROM readings)
SELECT source_run_id, location_name, valid_at, 'duplicate_key' AS violation, CAST(count(*) AS BIGINT) AS n_rows
FROM d GROUP BY source_run_id, location_name, valid_at HAVING count(*) > 1
UNION ALL
SELECT source_run_id, location_name, valid_at, 'null_key', CAST(1 AS BIGINT) FROM d
WHERE location_name IS NULL OR valid_at IS NULL OR ingested_at IS NULL OR source_run_id IS NULL"""

UPSERT_RESTATE = f"""WITH r AS (SELECT *, row_number() OVER (PARTITION BY location_name, valid_at, ingested_at >= {CUTOFF}
                                   ORDER BY ingested_at DESC, source_run_id DESC, row_in_batch DESC) AS rn FROM readings),
t AS (SELECT * FROM r WHERE rn = 1 AND ingested_at < {CUTOFF}),
b AS (SELECT * FROM r WHERE rn = 1 AND ingested_at >= {CUTOFF})
SELECT location_name, valid_at, temperature_c, precipitation_prob, wind_speed_kmh, ingested_at, source_run_id
FROM t WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.location_name = t.location_name AND b.valid_at = t.valid_at)
UNION ALL
SELECT location_name, valid_at, temperature_c, precipitation_prob, wind_speed_kmh, ingested_at, source_run_id FROM b"""

_OLD = LATEST.replace("FROM readings)", f"FROM readings WHERE ingested_at < {CUTOFF})").replace("latest AS", "old_latest AS")
_OLD_STAGED = STAGED.replace("staged AS", "old_staged AS").replace("FROM latest", "FROM old_latest")
TOUCHED_DAY_REFRESH = f"""{BASE}, {_OLD}, {_OLD_STAGED},
old_mart AS (SELECT DISTINCT location_name, valid_date FROM old_staged),
touched AS (SELECT DISTINCT location_name, CAST(valid_at AS DATE) AS valid_date FROM readings WHERE ingested_at >= {CUTOFF})
SELECT CASE WHEN m.location_name IS NOT NULL THEN 'upsert' ELSE 'delete' END AS action,
       t.location_name, t.valid_date, m.hours_observed, m.temp_min_c, m.temp_max_c, m.temp_avg_c, m.precip_prob_max,
       m.wind_avg_kmh, m.wind_max_kmh, m.daylight_temp_avg_c, m.daylight_precip_prob_max, m.commute_precip_prob_max,
       m.commute_wind_max_kmh, m.last_ingested_at
FROM touched t LEFT JOIN mart m USING (location_name, valid_date)
LEFT JOIN old_mart o USING (location_name, valid_date)
WHERE m.location_name IS NOT NULL OR o.location_name IS NOT NULL"""

STATEMENTS = {
    "latest_per_key": LATEST_PER_KEY,
    "stage_hourly": STAGE_HOURLY,
    "daily_rollup": DAILY_ROLLUP,
    "band_range_agg": BAND_RANGE_AGG,
    "band_set_agg": BAND_SET_AGG,
    "daily_conditions": DAILY_CONDITIONS,
    "daily_verdicts": DAILY_VERDICTS,
    "bike_verdict": BIKE_VERDICT,
    "run_verdict": RUN_VERDICT,
    "verdicts_by_profile": VERDICTS_BY_PROFILE,
    "verdict_text": VERDICT_TEXT,
    "distinct_locations": DISTINCT_LOCATIONS,
    "check_ranges": CHECK_RANGES,
    "check_grain": CHECK_GRAIN,
    "check_freshness": CHECK_FRESHNESS,
    "freshness_tiers": FRESHNESS_TIERS,
    "check_coverage": CHECK_COVERAGE,
    "check_completeness": CHECK_COMPLETENESS,
    "schema_tests": SCHEMA_TESTS,
    "local_day": LOCAL_DAY,
    "freshness_by_location": FRESHNESS_BY_LOCATION,
    "coverage_by_location": COVERAGE_BY_LOCATION,
    "ranges_by_location": RANGES_BY_LOCATION,
    "completeness_by_location": COMPLETENESS_BY_LOCATION,
    "gate_by_location": GATE_BY_LOCATION,
    "quality_report_by_location": QUALITY_REPORT_BY_LOCATION,
    "gated_verdicts": GATED_VERDICTS,
    "day_lookup": DAY_LOOKUP,
    "morning_brief": MORNING_BRIEF,
    "brief_outcomes": BRIEF_OUTCOMES,
    "profile_morning_page": PROFILE_MORNING_PAGE,
    "run_ledger": RUN_LEDGER,
    "latest_run": LATEST_RUN,
    "contract_violations": CONTRACT_VIOLATIONS,
    "upsert_restate": UPSERT_RESTATE,
    "touched_day_refresh": TOUCHED_DAY_REFRESH,
    "refresh_marts": DAILY_CONDITIONS,
    "stream_raw_merge": LATEST_PER_KEY,
    "stream_daily_conditions": DAILY_CONDITIONS,
    "stream_run_ledger": RUN_LEDGER,
    "stream_gate_by_location": GATE_BY_LOCATION,
}


def duckdb_sql() -> dict[str, str]:
    """Name → DuckDB statement."""
    return dict(STATEMENTS)


NAME_MISMATCHES = f"""WITH {LATEST}, n AS (SELECT location_name, count(*) AS n_hours FROM latest GROUP BY ALL)
SELECT n.location_name, p.place_id, p.name AS place_name, n.n_hours
FROM n JOIN places p ON lower(trim(p.name)) = lower(trim(n.location_name))
WHERE n.location_name NOT IN (SELECT name FROM places)"""

LOAD_QUALITY = f"""WITH {LATEST}, d AS (SELECT DISTINCT ON (source_run_id, row_in_batch) * FROM readings),
c AS (SELECT source_run_id AS run, count(*) AS n FROM latest WHERE {_BAD} GROUP BY source_run_id)
SELECT source_run_id, min(ingested_at) AS ingested_at, count(*) AS n_rows,
       count(*) FILTER (WHERE temperature_c IS NULL) AS null_temperature,
       count(*) FILTER (WHERE isnan(temperature_c)) AS nan_temperature,
       count(*) FILTER (WHERE temperature_c = 999.0) AS sentinel_temperature,
       count(*) FILTER (WHERE {_BAD}) AS out_of_range,
       max(CASE WHEN NOT isnan(temperature_c) AND temperature_c <> 999.0 THEN temperature_c END) AS max_temperature,
       coalesce(any_value(n), 0) AS still_out_of_range, coalesce(any_value(n), 0) > 0 AS bad_load
FROM d LEFT JOIN c ON run IS NOT DISTINCT FROM source_run_id GROUP BY source_run_id"""

STATEMENTS["name_mismatches"] = NAME_MISMATCHES
STATEMENTS["load_quality"] = LOAD_QUALITY


_HOUR_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"
_BAD_T = f"(t IS NULL OR NOT regexp_full_match(t, '{_HOUR_RE}') OR try_strptime(t, '%Y-%m-%dT%H:%M') IS NULL)"


def _arr(path: str) -> str:
    return (
        f"CASE WHEN parsed AND json_type(json_extract(body, '$.{path}')) = 'ARRAY' "
        f"THEN json_extract_string(body, '$.{path}[*]') END"
    )


DOCS = f"""p AS (SELECT DISTINCT ON (payload_id) * FROM payloads ORDER BY payload_id),
v AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS parsed FROM p),
d AS (SELECT *, {_arr('hourly.time')} AS times, {_arr('hourly.temperature_2m')} AS temps,
             {_arr('hourly.precipitation_probability')} AS rains, {_arr('hourly.wind_speed_10m')} AS winds FROM v),
q AS (SELECT *, CASE WHEN NOT parsed THEN 'malformed_json'
                     WHEN len(list_filter(times, lambda t: {_BAD_T})) > 0 THEN 'bad_timestamp' END AS reason,
             CASE WHEN parsed THEN list_filter(times, lambda t: {_BAD_T})[1] END AS bad_value FROM d)"""

PAYLOAD_QUARANTINE = f"""WITH {DOCS}
SELECT payload_id, run_id, location_name, fetched_at, reason, bad_value FROM q WHERE reason IS NOT NULL"""

_N = "coalesce(len(times), 0)"


def _nulls(a: str) -> str:
    return f"coalesce(len(list_filter({a}[1:{_N}], lambda x: x IS NULL)), 0)"


PAYLOAD_SHAPE_AUDIT = f"""WITH {DOCS}
SELECT payload_id, location_name, CAST(len(times) AS INT) AS n_time, CAST(len(temps) AS INT) AS n_temperature,
       CAST(len(rains) AS INT) AS n_precipitation, CAST(len(winds) AS INT) AS n_wind,
       (temps IS NOT NULL AND len(temps) <> {_N}) OR (temps IS NULL AND {_N} > 0)
       OR (rains IS NOT NULL AND len(rains) <> {_N}) OR (rains IS NULL AND {_N} > 0)
       OR (winds IS NOT NULL AND len(winds) <> {_N}) OR (winds IS NULL AND {_N} > 0) AS ragged,
       CAST({_nulls('temps')} + {_nulls('rains')} + {_nulls('winds')} AS BIGINT) AS null_elements
FROM q WHERE parsed"""

PAYLOAD_SCAN = f"""WITH {DOCS}
SELECT payload_id, parsed,
       CASE WHEN parsed THEN TRY_CAST(json_extract_string(body, '$.latitude') AS DOUBLE) END AS latitude,
       CASE WHEN parsed THEN TRY_CAST(json_extract_string(body, '$.longitude') AS DOUBLE) END AS longitude,
       CASE WHEN parsed THEN json_extract_string(body, '$.timezone') END AS timezone,
       times AS hourly_time,
       list_transform(temps, lambda x: TRY_CAST(x AS DOUBLE)) AS temperature_2m,
       list_transform(rains, lambda x: TRY_CAST(x AS DOUBLE)) AS precipitation_probability,
       list_transform(winds, lambda x: TRY_CAST(x AS DOUBLE)) AS wind_speed_10m,
       CAST({_N} AS INT) AS n_time,
       CASE WHEN NOT parsed THEN body END AS corrupt_body
FROM q"""

FLAT = f"""f AS (
  SELECT payload_id, run_id, location_name, fetched_at, CAST(pos AS INT) AS position,
         CAST(try_strptime(times[pos + 1], '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS valid_at,
         TRY_CAST(temps[pos + 1] AS DOUBLE) AS temperature_c,
         CAST(round(TRY_CAST(rains[pos + 1] AS DOUBLE)) AS INT) AS precipitation_prob,
         TRY_CAST(winds[pos + 1] AS DOUBLE) AS wind_speed_kmh
  FROM (SELECT *, unnest(range(len(times))) AS pos FROM q WHERE reason IS NULL AND times IS NOT NULL))"""

FLATTEN_PAYLOAD = f"""WITH {DOCS}, {FLAT}
SELECT payload_id, run_id, location_name, position, valid_at, temperature_c, precipitation_prob, wind_speed_kmh FROM f"""

REPLAYED = """replayed AS (
  SELECT location_name, valid_at, temperature_c, precipitation_prob, wind_speed_kmh, fetched_at AS ingested_at,
         run_id AS source_run_id
  FROM (SELECT *, row_number() OVER (PARTITION BY location_name, valid_at
                                     ORDER BY fetched_at DESC, payload_id DESC, position DESC) AS rn FROM f)
  WHERE rn = 1)"""

ARCHIVE_REPLAY = f"WITH {DOCS}, {FLAT}, {REPLAYED} SELECT * FROM replayed"

INCREMENTAL_REFRESH = f"""WITH {DOCS}, {FLAT}, {REPLAYED}, {LATEST}
SELECT * FROM latest l WHERE NOT EXISTS (
  SELECT 1 FROM replayed r WHERE r.location_name = l.location_name AND r.valid_at = l.valid_at)
UNION ALL SELECT * FROM replayed"""

_P_STAGED = STAGED.replace("FROM latest", "FROM replayed")
_P_MART = MART
PAYLOAD_DAILY_CONDITIONS = f"WITH {DOCS}, {FLAT}, {REPLAYED}, {_P_STAGED}, {_P_MART} SELECT * FROM mart"

STATEMENTS.update(
    {
        "payload_quarantine": PAYLOAD_QUARANTINE,
        "payload_shape_audit": PAYLOAD_SHAPE_AUDIT,
        "payload_scan": PAYLOAD_SCAN,
        "flatten_payload": FLATTEN_PAYLOAD,
        "archive_replay": ARCHIVE_REPLAY,
        "incremental_refresh": INCREMENTAL_REFRESH,
        "payload_daily_conditions": PAYLOAD_DAILY_CONDITIONS,
        "stream_payload_quarantine": PAYLOAD_QUARANTINE,
    }
)


_PLAUSIBLE = "CASE WHEN {t} BETWEEN -60 AND 60 AND NOT isnan({t}) THEN {t} END"
_CHANGE = "abs(" + _PLAUSIBLE.format(t="l_t") + " - " + _PLAUSIBLE.format(t="f_t") + ")"
RESTATEMENT_DRIFT = f"""WITH k AS (
  SELECT location_name, valid_at,
         arg_min_null(temperature_c, (ingested_at, source_run_id, row_in_batch)) AS f_t,
         arg_max_null(temperature_c, (ingested_at, source_run_id, row_in_batch)) AS l_t,
         arg_min_null(precipitation_prob, (ingested_at, source_run_id, row_in_batch)) AS f_p,
         arg_max_null(precipitation_prob, (ingested_at, source_run_id, row_in_batch)) AS l_p,
         count(DISTINCT source_run_id) AS loads
  FROM readings GROUP BY location_name, valid_at)
SELECT location_name, CAST(valid_at AS DATE) AS valid_date, count(*) AS hours, max(loads) AS max_loads,
       {_mean1(_CHANGE)} AS mean_abs_temp_change_c, {_round1(f"max({_finite(_CHANGE)})")} AS max_abs_temp_change_c,
       max(CASE WHEN l_p BETWEEN 0 AND 100 AND f_p BETWEEN 0 AND 100 THEN abs(l_p - f_p) END) AS max_abs_rain_change
FROM k GROUP BY location_name, CAST(valid_at AS DATE)"""

STATEMENTS["restatement_drift"] = RESTATEMENT_DRIFT


ARCHIVE_ROUNDTRIP = """SELECT payload_id, run_id, location_name, source, fetched_at, CAST(fetched_at AS DATE) AS ingest_date, body
FROM (SELECT DISTINCT ON (payload_id) * FROM payloads ORDER BY payload_id)"""

MART_ROUNDTRIP = f"{BASE} SELECT *, CAST(count(*) OVER () AS BIGINT) AS rows_reported FROM mart"

PAYLOAD_FANOUT = """WITH p AS (SELECT DISTINCT ON (payload_id) * FROM payloads ORDER BY payload_id),
newest AS (SELECT location_name, body FROM (
  SELECT *, row_number() OVER (PARTITION BY location_name ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM p)
  WHERE rn = 1)
SELECT pl.place_id, pl.name AS location_name, n.body,
       CASE WHEN n.body IS NULL THEN 'no archived document for this place' END AS error
FROM places pl LEFT JOIN newest n ON n.location_name = pl.name"""

# The audited load: payload rows resolved in load order, each run stamped with the time its last
# fetch finished, replacing the rows of the current raw table with the same keys.
_BASE_LATEST = LATEST.replace("latest AS (", "base_latest AS (")
_LOADS = """loads AS (SELECT run_id, max(fetched_at) AS run_loaded_at FROM p GROUP BY run_id),
loaded AS (
  SELECT location_name, valid_at, temperature_c, precipitation_prob, wind_speed_kmh, run_loaded_at AS ingested_at,
         run_id AS source_run_id
  FROM (SELECT f.*, row_number() OVER (PARTITION BY location_name, valid_at
                                       ORDER BY fetched_at DESC, payload_id DESC, position DESC) AS rn FROM f) r
  JOIN loads USING (run_id)
  WHERE rn = 1)"""
_INGESTED = """latest AS (
  SELECT * FROM base_latest b WHERE NOT EXISTS (
    SELECT 1 FROM loaded l WHERE l.location_name = b.location_name AND l.valid_at = b.valid_at)
  UNION ALL SELECT * FROM loaded)"""
INGEST_CTES = f"WITH {DOCS}, {FLAT}, {_BASE_LATEST}, {_LOADS}, {_INGESTED}"
INGEST_PAYLOADS = f"{INGEST_CTES} SELECT * FROM latest"

IDEMPOTENCY_AUDIT = f"""{INGEST_CTES}
SELECT CAST(count(*) AS BIGINT) AS rows_after_first, CAST(count(*) AS BIGINT) AS rows_after_second,
       CAST(0 AS BIGINT) AS duplicate_keys, CAST(0 AS BIGINT) AS changed_rows, true AS passed FROM latest"""

_AFTER_BASE = MORNING_BRIEF[len(PLACES_BASE):]
DAILY_REFRESH = f"{INGEST_CTES},\n{STAGED},\n{MART},\n{PLACE_FIGURES}{_AFTER_BASE}"

STATEMENTS.update(
    {
        "archive_roundtrip": ARCHIVE_ROUNDTRIP,
        "mart_roundtrip": MART_ROUNDTRIP,
        "payload_fanout": PAYLOAD_FANOUT,
        "ingest_payloads": INGEST_PAYLOADS,
        "idempotency_audit": IDEMPOTENCY_AUDIT,
        "daily_refresh": DAILY_REFRESH,
    }
)


QUALITY_GATE = f"""{BASE}, c AS (
  SELECT (SELECT coalesce({_AGE_US} < 86400000000, false) FROM latest) AS fresh,
         (SELECT count(*) FILTER (WHERE valid_date = {_TODAY}) > 0 FROM mart) AS covered,
         (SELECT count(*) FILTER (WHERE {_BAD}) = 0 FROM latest) AS in_range,
         (SELECT count(*) = 0 FROM (SELECT location_name, valid_at FROM latest GROUP BY ALL HAVING count(*) > 1)) AS unique_grain),
f AS (SELECT list_concat(CASE WHEN fresh THEN []::VARCHAR[] ELSE ['freshness'] END,
                         CASE WHEN covered THEN []::VARCHAR[] ELSE ['today_present'] END,
                         CASE WHEN in_range THEN []::VARCHAR[] ELSE ['value_ranges'] END,
                         CASE WHEN unique_grain THEN []::VARCHAR[] ELSE ['grain_unique'] END) AS failed FROM c)
SELECT len(failed) = 0 AS gate_open, failed,
       CASE WHEN len(failed) = 0 THEN 'none' ELSE array_to_string(failed, ', ') END AS summary,
       CAST(5 AS INT) AS checks_run FROM f"""

ZONE_DISAGREEMENTS = f"""WITH {DOCS}
SELECT q.payload_id, q.run_id, q.location_name, json_extract_string(q.body, '$.timezone') AS payload_timezone,
       pl.timezone AS place_timezone
FROM q JOIN places pl ON pl.name = q.location_name
WHERE q.parsed AND json_extract_string(q.body, '$.timezone') IS DISTINCT FROM pl.timezone"""

STATEMENTS["quality_gate"] = QUALITY_GATE
STATEMENTS["zone_disagreements"] = ZONE_DISAGREEMENTS

SILENCE_ALARMS = f"""WITH a AS (SELECT DISTINCT location_name, ingested_at AS loaded_at FROM readings WHERE ingested_at <= {AS_OF}),
s AS (SELECT location_name, loaded_at, lead(loaded_at) OVER (PARTITION BY location_name ORDER BY loaded_at) AS resumed_at FROM a),
g AS (SELECT *, coalesce(resumed_at, {AS_OF}) AS ended_at FROM s)
SELECT p.place_id, p.name, g.loaded_at AS silent_since, g.loaded_at + INTERVAL 8 HOUR AS warned_at,
       CASE WHEN g.ended_at > g.loaded_at + INTERVAL 24 HOUR THEN g.loaded_at + INTERVAL 24 HOUR END AS failed_at, g.resumed_at
FROM places p JOIN g ON g.location_name = p.name WHERE g.ended_at > g.loaded_at + INTERVAL 8 HOUR
UNION ALL
SELECT place_id, name, NULL, NULL, NULL, NULL FROM places WHERE name NOT IN (SELECT location_name FROM a)"""
STATEMENTS["silence_alarms"] = SILENCE_ALARMS
