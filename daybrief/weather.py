"""The weather preset: names, schemas, bands, limits and the wording of checks and verdicts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw hourly table: key, measures and lineage, in stored order.
KEY = ["location_name", "valid_at"]
MEASURES = ["temperature_c", "precipitation_prob", "wind_speed_kmh"]
LINEAGE = ["ingested_at", "source_run_id"]
RAW_COLUMNS = KEY + MEASURES + LINEAGE

# Restatement order of the readings log: later ingest wins, then run id, then position in the load.
READING_VERSION = ["ingested_at", "source_run_id", "row_in_batch"]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("location_name", T.StringType()),
        T.StructField("valid_at", T.TimestampNTZType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("precipitation_prob", T.IntegerType()),
        T.StructField("wind_speed_kmh", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source_run_id", T.StringType()),
    ]
)

MART_KEY = ["location_name", "valid_date"]
MART_COLUMNS = [
    "location_name",
    "valid_date",
    "hours_observed",
    "temp_min_c",
    "temp_max_c",
    "temp_avg_c",
    "precip_prob_max",
    "wind_avg_kmh",
    "wind_max_kmh",
    "daylight_temp_avg_c",
    "daylight_precip_prob_max",
    "commute_precip_prob_max",
    "commute_wind_max_kmh",
    "last_ingested_at",
]

# Plausible temperature for staging and the range check, in degrees C, inclusive.
TEMP_MIN_C, TEMP_MAX_C = -60.0, 60.0
# Rain chance bounds in percent, inclusive.
RAIN_MIN, RAIN_MAX = 0, 100
# Daylight band: local hours 7 to 20 inclusive.
DAYLIGHT_FIRST_HOUR, DAYLIGHT_LAST_HOUR = 7, 20
# Commute band: local hours 8, 9, 17 and 18.
COMMUTE_HOURS = (8, 9, 17, 18)
# A day with fewer observed hours than this is partial.
MIN_HOURS_PER_DAY = 20
# Freshness: blocking limit and the warning tier, in hours.
FRESHNESS_LIMIT_HOURS = 24
FRESHNESS_WARN_HOURS = 8
# Zone whose calendar day the table-wide coverage check uses.
DEFAULT_ZONE = "America/Sao_Paulo"
# Source name stamped on payload loads and ledger events.
SOURCE = "weather"
# Longest ledger message kept, in characters.
MESSAGE_LIMIT = 500

# Check names, in report order, and which of them block serving.
CHECKS = ["freshness", "today_present", "day_completeness", "value_ranges", "grain_unique"]
BLOCKING_CHECKS = ["freshness", "today_present", "value_ranges", "grain_unique"]


@dataclass(frozen=True)
class Thresholds:
    """Personal limits, applied only when serving so that changing one needs no rebuild."""

    max_bike_wind_kmh: float = 35.0
    max_bike_precip_prob: int = 40
    min_run_temp_c: float = 4.0
    max_run_temp_c: float = 30.0


DEFAULT_THRESHOLDS = Thresholds()

# Verdict wording. {rain} prints as an integer, {wind} and {temp} with one decimal.
BIKE_QUESTION = "bike to work?"
RUN_QUESTION = "run outside?"
BIKE_RAIN_REASON = "{rain}% rain at commute time"
BIKE_WIND_REASON = "gusts to {wind} km/h"
BIKE_SUMMARY = "{rain}% rain, wind {wind} km/h"
RUN_COLD_REASON = "only {temp}°C"
RUN_HOT_REASON = "{temp}°C is brutal"
RUN_SUMMARY = "{temp}°C, {rain}% rain"
NO_REASONS = "conditions look fine"
MISSING_NUMBER = "None"
QUESTION_WIDTH = 22
HEADING_SEPARATOR = " — "
HEADING_DATE_FORMAT = "EEEE dd MMMM yyyy"

# Fixed schema of a forecast document; unknown keys are ignored, malformed bodies land in the
# corrupt-record column instead of looking like an empty document. The fields are variants, which
# keep each value's JSON type, so a wrongly typed value becomes null without failing the document.
CORRUPT_COLUMN = "_corrupt_record"
MEASURE_FIELDS = ("temperature_2m", "precipitation_probability", "wind_speed_10m")
PAYLOAD_BODY_SCHEMA = T.StructType(
    [T.StructField(name, T.VariantType()) for name in ("latitude", "longitude", "timezone", "hourly")]
    + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)

# Shape of a forecast hour on the wire: local wall clock to the minute, no offset.
HOUR_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"
