"""Flatten parallel hourly arrays into one typed row per forecast hour.

The time array alone sets the row count: measure arrays that are shorter, absent or hold nulls
give null measures and surplus elements are ignored. Rows come from ``posexplode`` of the time
array and ``get`` on the measure arrays (``get`` is null out of range even under ANSI mode;
``arrays_zip`` would pad to the longest array instead). A payload fails as a whole when its body
is not a JSON object or any time element is not a real 'YYYY-MM-DDTHH:MM' local time; failed
payloads load nothing and are listed with a reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybrief import weather
from daybrief.functions.clock import strict_hour
from daybrief.sources.payloads import distinct_payloads, keep_where, length, number, parse

MEASURE_ARRAYS = {
    "temperature_c": "temperature_2m",
    "precipitation_prob": "precipitation_probability",
    "wind_speed_kmh": "wind_speed_10m",
}


def _hour(x: Column) -> Column:
    return strict_hour(x, weather.HOUR_PATTERN)


def validate(payloads: DataFrame, distinct: bool = True) -> DataFrame:
    """Payloads with doc, parsed, hours (the time elements read), reason (null when loadable) and bad_value.

    With distinct=False, copies of a payload are kept: parsing is then a map-only step, and a
    later latest-per-key shuffle resolves the copies' identical rows, which avoids shuffling
    whole documents just to drop copies.
    """
    p = parse(distinct_payloads(payloads) if distinct else payloads)
    # Times are read once here, for the check and for the rows made of them.
    timed = p.withColumn("hours", F.transform("doc.hourly.time", _hour))
    has_bad = F.coalesce(F.exists("hours", lambda x: x.isNull()), F.lit(False))
    reason = F.when(~F.col("parsed"), F.lit("malformed_json")).when(has_bad, F.lit("bad_timestamp"))
    first_bad = F.get(F.filter("doc.hourly.time", lambda x: _hour(x).isNull()), F.lit(0))
    bad_value = F.when(F.col("parsed") & has_bad, first_bad)
    return timed.withColumn("reason", reason).withColumn("bad_value", bad_value)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("bad_value", T.StringType()),
    ]
)


def quarantine(validated: DataFrame) -> DataFrame:
    """Payloads that cannot be loaded, with the reason and the first bad time element."""
    return keep_where(validated, F.col("reason").isNotNull()).select(
        "payload_id", "run_id", "location_name", "fetched_at", "reason", "bad_value"
    )


def count_hours(validated: DataFrame) -> int:
    """How many hours the documents hold, copies and those of failed payloads included."""
    return validated.agg(F.sum(length(F.col("hours")))).first()[0] or 0


def _finite(x: Column) -> Column:
    """x, or null for NaN. Unlike a condition on x, it computes x once."""
    return F.nanvl(x, F.lit(None).cast("double"))


def flatten(validated: DataFrame, keep: tuple[str, ...] = ("payload_id", "run_id", "location_name")) -> DataFrame:
    """One row per time element of each loadable payload, with its 0-based position."""
    loadable_hours = F.when(F.col("reason").isNull(), F.col("hours"))
    exploded = validated.select(*keep, "doc", F.posexplode(loadable_hours).alias("position", "valid_at"))

    def at(name: str) -> Column:
        return _finite(number(F.get(F.col(f"doc.hourly.{name}"), F.col("position"))))

    rain = F.round(at(MEASURE_ARRAYS["precipitation_prob"]), 0).try_cast("int")
    return exploded.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        "valid_at",
        at(MEASURE_ARRAYS["temperature_c"]).alias("temperature_c"),
        rain.alias("precipitation_prob"),
        at(MEASURE_ARRAYS["wind_speed_kmh"]).alias("wind_speed_kmh"),
    )


def shape_audit(validated: DataFrame) -> DataFrame:
    """Per parsed payload: array lengths, whether they are ragged, and null measure elements."""
    h = "doc.hourly"
    n_time = length(F.col(f"{h}.time"))
    lengths = {
        "n_temperature": F.col(f"{h}.temperature_2m"),
        "n_precipitation": F.col(f"{h}.precipitation_probability"),
        "n_wind": F.col(f"{h}.wind_speed_10m"),
    }
    t = F.coalesce(n_time, F.lit(0))
    ragged = F.lit(False)
    nulls = F.lit(0)
    for arr in lengths.values():
        present = arr.isNotNull()
        ragged = ragged | (present & (length(arr) != t)) | (~present & (t > 0))
        nulls = nulls + F.coalesce(length(F.filter(F.slice(arr, 1, t), F.is_variant_null)), F.lit(0))
    return keep_where(validated, F.col("parsed")).select(
        "payload_id",
        "location_name",
        n_time.cast("int").alias("n_time"),
        *[length(a).cast("int").alias(name) for name, a in lengths.items()],
        ragged.alias("ragged"),
        nulls.cast("bigint").alias("null_elements"),
    )
