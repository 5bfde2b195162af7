"""Per-micro-batch merges into stored tables: raw by version, mart by touched day, gate by place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybrief import weather
from daybrief.operators import flatten, quality, rollup
from daybrief.operators.latest import latest_by
from daybrief.session import materialise
from daybrief.sources import store
from daybrief.sources.store import MART_SCHEMA, Workspace

# Version of a stored raw row; the greatest wins. tier 0 is the readings log ordered by ingest
# time, run id and position; tier 1 is a payload load ordered by fetch time, payload id and
# position, which always supersedes the log it is loaded on top of.
VERSION_TYPE = T.StructType(
    [
        T.StructField("tier", T.IntegerType()),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("id", T.LongType()),
        T.StructField("run", T.StringType()),
        T.StructField("pos", T.IntegerType()),
    ]
)
STREAM_RAW_SCHEMA = T.StructType(weather.RAW_SCHEMA.fields + [T.StructField("version", VERSION_TYPE)])

GATE_SCHEMA = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("fresh", T.BooleanType()),
        T.StructField("covered", T.BooleanType()),
        T.StructField("in_range", T.BooleanType()),
        T.StructField("unique_grain", T.BooleanType()),
        T.StructField("gate_open", T.BooleanType()),
        T.StructField("failed", T.ArrayType(T.StringType())),
    ]
)


def reading_version() -> Column:
    return F.struct(
        F.lit(0).alias("tier"),
        F.col("ingested_at").alias("at"),
        F.lit(None).cast("bigint").alias("id"),
        F.col("source_run_id").alias("run"),
        F.col("row_in_batch").cast("int").alias("pos"),
    )


def payload_version() -> Column:
    return F.struct(
        F.lit(1).alias("tier"),
        F.col("fetched_at").alias("at"),
        F.col("payload_id").cast("bigint").alias("id"),
        F.col("run_id").alias("run"),
        F.col("position").cast("int").alias("pos"),
    )


def payload_rows(validated: DataFrame) -> DataFrame:
    """Raw rows of loadable payloads with their version; ingested_at is the payload's fetch time."""
    flat = flatten.flatten(validated, keep=("payload_id", "run_id", "location_name", "fetched_at"))
    return flat.select(
        "location_name",
        "valid_at",
        *weather.MEASURES,
        F.col("fetched_at").alias("ingested_at"),
        F.col("run_id").alias("source_run_id"),
        payload_version().alias("version"),
    )


def newest(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """The row of the greatest version per key; n_rows is the number of rows, if known.

    The version's time and run are those of the row itself, so they cross the network once.
    """
    own = {"at": "ingested_at", "run": "source_run_id"}
    parts = [own.get(f, f"_{f}") for f in VERSION_TYPE.fieldNames()]
    apart = [F.col(f"version.{f}").alias(f"_{f}") for f in VERSION_TYPE.fieldNames() if f not in own]
    settled = store.settle(rows.select(*weather.RAW_COLUMNS, *apart), "valid_at", n_rows)
    latest = latest_by(settled, [*store.SETTLED, *weather.KEY], [F.col(c).desc() for c in parts])
    version = F.struct(*[F.col(c).alias(f) for c, f in zip(parts, VERSION_TYPE.fieldNames())])
    return latest.select(*weather.RAW_COLUMNS, version.alias("version"), *store.PARTITIONS)


def read_raw(spark: SparkSession, ws: Workspace) -> DataFrame:
    return store.read_stored(spark, ws.raw, STREAM_RAW_SCHEMA)


def merge_raw(spark: SparkSession, ws: Workspace, rows: DataFrame, tag: str) -> None:
    """Merge versioned raw rows into the stored raw table.

    Only the (day, location bucket) partitions the rows fall in are read and rewritten, and a
    stored row is replaced only by a row of a greater version, so replaying rows changes nothing.
    """
    batch = rows.select(*weather.RAW_COLUMNS, "version")
    placed = store.with_partitions(batch, "valid_at")
    parts = materialise(placed.groupBy(*store.PARTITIONS).agg(F.count(F.lit(1)).alias("n_rows")))
    current = store.read_partitions(spark, ws.raw, STREAM_RAW_SCHEMA, parts)
    n_rows = (parts.agg(F.sum("n_rows")).first()[0] or 0) + current.count()
    # One newest-row pass over stored rows and the whole batch also resolves the batch's repeats.
    merged = newest(current.select(*batch.columns).unionByName(batch), n_rows)
    store.rewrite_partitions(spark, merged, parts, ws.raw, tag, STREAM_RAW_SCHEMA, settled=True)


def touched_days(rows: DataFrame) -> DataFrame:
    """(location_name, valid_date) of raw rows."""
    return rows.select("location_name", F.to_date("valid_at").alias("valid_date")).distinct()


def rebuild_mart(spark: SparkSession, ws: Workspace) -> None:
    """Replace the stored mart with one built from the whole stored raw table."""
    raw = read_raw(spark, ws).select(*weather.RAW_COLUMNS)
    mart = rollup.daily_conditions(rollup.stage_hourly(raw))
    store.write_full(store.with_partitions(mart, "valid_date"), ws.mart)


def update_mart(spark: SparkSession, ws: Workspace, touched: DataFrame, tag: str) -> None:
    """Recompute the touched location-days from the stored raw table and rewrite their mart
    partitions; untouched days keep their rows and emptied days disappear.

    A mart day depends only on the raw rows of that location and day, and both tables share the
    (day, location bucket) partitioning, so the recompute reads just the touched partitions. Hours
    are summed up before the touched days are picked, so that few rows are shuffled.
    """
    days = store.with_partitions(touched, "valid_date")
    parts = days.select(*store.PARTITIONS).distinct()
    raw = store.read_partitions(spark, ws.raw, STREAM_RAW_SCHEMA, parts)
    fresh = rollup.daily_conditions(rollup.stage_hourly(raw.select(*weather.RAW_COLUMNS))).join(
        days.select(*weather.MART_KEY), weather.MART_KEY, "left_semi"
    )
    old = store.read_partitions(spark, ws.mart, MART_SCHEMA, parts).join(
        days.select(*weather.MART_KEY), weather.MART_KEY, "left_anti"
    )
    content = store.with_partitions(fresh, "valid_date").unionByName(old)
    store.rewrite_partitions(spark, content, parts, ws.mart, tag, MART_SCHEMA)


GATE_PARTITIONS = ["key_bucket"]
DAY_FIGURES_SCHEMA = T.StructType(
    [
        T.StructField("location_name", T.StringType()),
        T.StructField("valid_date", T.DateType()),
        T.StructField("latest_ingested_at", T.TimestampNTZType()),
        T.StructField("bad_rows", T.LongType()),
        T.StructField("duplicate_keys", T.LongType()),
    ]
)


def update_day_figures(spark: SparkSession, ws: Workspace, touched: DataFrame, tag: str) -> None:
    """Recompute the raw figures of the touched location-days from the stored raw table and
    rewrite their partitions of the day-figures table."""
    days = store.with_partitions(touched, "valid_date")
    parts = days.select(*store.PARTITIONS).distinct()
    raw = store.read_partitions(spark, ws.raw, STREAM_RAW_SCHEMA, parts)
    fresh = quality.day_figures(raw.select(*weather.RAW_COLUMNS)).join(
        days.select(*weather.MART_KEY), weather.MART_KEY, "left_semi"
    )
    old = store.read_partitions(spark, ws.path("day_figures"), DAY_FIGURES_SCHEMA, parts).join(
        days.select(*weather.MART_KEY), weather.MART_KEY, "left_anti"
    )
    content = store.with_partitions(fresh, "valid_date").unionByName(old)
    store.rewrite_partitions(
        spark, content, parts, ws.path("day_figures"), tag, DAY_FIGURES_SCHEMA
    )


def gate_rows(spark: SparkSession, ws: Workspace, places: DataFrame, as_of: Column) -> DataFrame:
    """gate_by_location for the given places, from the day-figures table and the stored mart.

    Both hold one row per place and day, so no raw rows are read here.
    """
    names = places.select(F.col("name").alias("location_name"))
    days = store.read_stored(spark, ws.path("day_figures"), DAY_FIGURES_SCHEMA).join(names, "location_name", "left_semi")
    mart = store.read_stored(spark, ws.mart, MART_SCHEMA).join(names, "location_name", "left_semi")
    return quality.gate_from_figures(quality.raw_figures_by_location(days), mart, places, as_of)


def update_gates(spark: SparkSession, ws: Workspace, places: DataFrame, names: DataFrame, as_of: Column, tag: str) -> None:
    """Recompute the gate of the places named in names and rewrite their gate-table buckets."""
    touched = places.join(names.select(F.col("location_name").alias("name")).distinct(), "name", "left_semi")
    fresh = store.with_key_bucket(gate_rows(spark, ws, touched, as_of), "place_id")
    buckets = fresh.select(*GATE_PARTITIONS).distinct()
    old = store.read_partitions(spark, ws.path("gate"), GATE_SCHEMA, buckets, GATE_PARTITIONS, "place_id")
    content = old.join(fresh.select("place_id"), "place_id", "left_anti").unionByName(fresh)
    store.rewrite_partitions(
        spark, content, buckets, ws.path("gate"), tag, GATE_SCHEMA, GATE_PARTITIONS
    )


def init_gates(spark: SparkSession, ws: Workspace, places: DataFrame, as_of: Column) -> None:
    """Give every place without a gate row one computed from the current stored tables."""
    store.create_table(spark, ws.path("gate"), GATE_SCHEMA, GATE_PARTITIONS)
    store.create_table(spark, ws.path("day_figures"), DAY_FIGURES_SCHEMA)
    have = store.read_stored(spark, ws.path("gate"), GATE_SCHEMA, GATE_PARTITIONS, "place_id").select("place_id")
    missing = places.join(have, "place_id", "left_anti")
    fresh = store.with_key_bucket(gate_rows(spark, ws, missing, as_of), "place_id")
    fresh.write.mode("append").partitionBy(*GATE_PARTITIONS).parquet(ws.path("gate"))


def read_gates(spark: SparkSession, ws: Workspace) -> DataFrame:
    gates = store.read_stored(spark, ws.path("gate"), GATE_SCHEMA, GATE_PARTITIONS, "place_id")
    return gates.select(*[f.name for f in GATE_SCHEMA.fields])
