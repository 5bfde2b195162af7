"""Stored tables: Parquet datasets partitioned by day and location bucket.

Raw and mart tables are partitioned by ``valid_date`` and ``loc_bucket`` (a hash bucket of the
location name), so an incremental update rewrites only the partitions its rows touch. Rows that
are resolved by key are brought together by day and slice of places first (``settle``), so one
shuffle serves both the resolution and the write. Other writes use the rebalance hint: rows stay
clustered by partition, so each partition gets few files, while adaptive execution splits an
oversized partition (a busy day) over several tasks.
Plain Parquet cannot overwrite a path that the same query reads, so a rewrite first writes the
new content of the touched partitions to a staging folder of its own, then replaces those
partitions with a dynamic partition overwrite. Replaying a rewrite gives the same table, which
is what makes a restarted micro-batch safe. A partition whose new content is empty gets one
marker row (null key) that readers skip, because a dynamic overwrite leaves a partition alone
when it receives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybrief import weather

PARTITIONS = ["valid_date", "loc_bucket"]
# Session setting for the number of location buckets per day. It is part of a table's layout:
# choose it when the tables are created (more buckets make incremental rewrites finer when a day
# holds many places) and keep it for their lifetime.
BUCKETS_KEY = "spark.daybrief.locationBuckets"
DEFAULT_BUCKETS = 1


def location_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKETS_KEY, str(DEFAULT_BUCKETS)))


def with_partitions(df: DataFrame, date_col: str, buckets: int | None = None) -> DataFrame:
    """Add the partition columns: the date of date_col and the location bucket."""
    n = buckets or location_buckets(df.sparkSession)
    return df.withColumn("valid_date", F.to_date(F.col(date_col))).withColumn(
        "loc_bucket", F.pmod(F.xxhash64("location_name"), F.lit(n)).cast("int")
    )


# Most parts into which the places of a day are split while rows are resolved and written.
DAY_SLICES = 32
# Rows for which a table gets one more such part, and rows that one task is given.
SLICE_ROWS = 1_000_000
TASK_ROWS = 500_000
SETTLED = [*PARTITIONS, "_slice"]


def settle(df: DataFrame, date_col: str, rows: int | None = None) -> DataFrame:
    """Add the partition columns and bring all rows of a place and day together in one task.

    Grouping by SETTLED and the key then needs no further shuffle, and neither does the write: a
    partition gets DAY_SLICES files at most. Given the number of rows, tasks keep their size
    however many rows there are, whatever the session's number of shuffle partitions (which stays
    the least), and small tables get few files.
    """
    slices = DAY_SLICES if rows is None else min(DAY_SLICES, 1 + rows // SLICE_ROWS)
    placed = with_partitions(df, date_col).withColumn("_slice", F.pmod(F.hash("location_name"), F.lit(slices)))
    tasks = 1 + (rows or 0) // TASK_ROWS
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return placed.repartition(tasks, *SETTLED)
    return placed.repartition(*SETTLED)


PARTITION_TYPES = {"valid_date": T.DateType(), "loc_bucket": T.IntegerType(), "key_bucket": T.IntegerType()}


KEY_BUCKETS = 8


def with_key_bucket(df: DataFrame, key: str, buckets: int = KEY_BUCKETS) -> DataFrame:
    """Add key_bucket, a hash bucket of a key column, for keyed tables without a day."""
    return df.withColumn("key_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))


def partitioned_schema(schema: T.StructType, partitions: list[str] = PARTITIONS) -> T.StructType:
    fields = [f for f in schema.fields if f.name not in partitions]
    return T.StructType(fields + [T.StructField(p, PARTITION_TYPES[p]) for p in partitions])


def read_stored(
    spark: SparkSession, path: str, schema: T.StructType, partitions: list[str] = PARTITIONS, present: str = "location_name"
) -> DataFrame:
    """A stored table with its fixed schema, marker rows (null ``present`` column) skipped."""
    df = spark.read.schema(partitioned_schema(schema, partitions)).parquet(path)
    return df.filter(F.col(present).isNotNull())


def create_table(spark: SparkSession, path: str, schema: T.StructType, partitions: list[str] = PARTITIONS) -> None:
    """Create an empty stored table unless one exists (appending no rows changes nothing).

    Jobs call this when they start, so it also finishes what an earlier run's crash interrupted.
    """
    finish_swaps(spark, path, schema, partitions)
    folder, files = hadoop_path(spark, staging_folder(path))
    files.mkdirs(folder)
    full = partitioned_schema(schema, partitions)
    spark.createDataFrame([], full).write.mode("append").partitionBy(*partitions).parquet(path)


def write_full(df: DataFrame, path: str, partitions: list[str] = PARTITIONS, settled: bool = False) -> None:
    """Replace the whole table with df (which carries the partition columns).

    settled says that ``settle`` already brought the rows of a partition together.
    """
    rows = df if settled else df.hint("rebalance", *partitions)
    rows.write.mode("overwrite").partitionBy(*partitions).parquet(path)


def rewrite_partitions(
    spark: SparkSession,
    content: DataFrame,
    touched: DataFrame,
    path: str,
    tag: str,
    schema: T.StructType,
    partitions: list[str] = PARTITIONS,
    settled: bool = False,
) -> None:
    """Replace the touched partitions of the table at path with content.

    content holds the complete new rows of the touched partitions (with partition columns);
    touched lists the partition values (valid_date, loc_bucket). Touched partitions without
    content get a marker row. The new rows are first written in full to a staging folder named by
    tag; see finish_swaps for what happens after a crash. If the table has none of the touched
    partitions yet, nothing can be lost and the rows are written to it at once. settled says that
    ``settle`` already brought the rows of a partition together.
    """
    full = partitioned_schema(schema, partitions)
    rows = content.select(*[f.name for f in full.fields])
    if not settled:
        rows = rows.hint("rebalance", *partitions)
    touched = touched.select(*partitions).distinct()
    held = spark.read.schema(full).parquet(path).select(*partitions)
    if held.join(F.broadcast(touched), partitions, "left_semi").isEmpty():
        _replace_partitions(rows, path, partitions)
        return
    staging = f"{staging_folder(path)}/{tag}"
    # The folder counts as complete only once the markers are in it, too.
    rows.write.mode("overwrite").option(MARK_SUCCESS, "false").partitionBy(*partitions).parquet(staging)
    filled = spark.read.schema(full).parquet(staging).select(*partitions).distinct()
    empty = touched.join(filled, partitions, "left_anti")
    markers = empty.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in full.fields if f.name not in partitions], *partitions
    )
    markers.write.mode("append").partitionBy(*partitions).parquet(staging)
    _swap(spark, staging, path, full, partitions)
    folder, files = hadoop_path(spark, staging)
    files.delete(folder, True)


MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def staging_folder(path: str) -> str:
    """Where complete new partitions of the table at path wait to be swapped in."""
    return f"{path}_staging"


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, as Hadoop objects."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def _swap(spark: SparkSession, staging: str, path: str, full: T.StructType, partitions: list[str]) -> None:
    """Replace the partitions of the table at path that staging holds."""
    _replace_partitions(spark.read.schema(full).parquet(staging).hint("rebalance", *partitions), path, partitions)


def _replace_partitions(rows: DataFrame, path: str, partitions: list[str]) -> None:
    """Replace the partitions that rows fall in; the others stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def finish_swaps(spark: SparkSession, path: str, schema: T.StructType, partitions: list[str] = PARTITIONS) -> int:
    """Finish swaps that a crash interrupted; returns how many there were.

    An overwrite removes the old partition before the new one is in place, so a crash in between
    leaves a hole. The staging folder still holds the complete new rows: it is deleted only after
    the swap. A folder finished here is marked, so that it is never swapped in again over later rows.
    """
    folder, files = hadoop_path(spark, staging_folder(path))
    if not files.exists(folder):
        return 0
    finished = 0
    for status in files.listStatus(folder):
        staged = status.getPath()
        marker = spark._jvm.org.apache.hadoop.fs.Path(staged, "_SWAPPED")
        complete = files.exists(spark._jvm.org.apache.hadoop.fs.Path(staged, "_SUCCESS"))
        if complete and not files.exists(marker):
            _swap(spark, staged.toString(), path, partitioned_schema(schema, partitions), partitions)
            files.create(marker).close()
            finished += 1
    return finished


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    touched: DataFrame,
    partitions: list[str] = PARTITIONS,
    present: str = "location_name",
) -> DataFrame:
    """Rows of the touched partitions only (partition pruning through a broadcast semi join).

    touched holds partition values, so it is bounded by the number of partitions a rewrite
    replaces; that bound is what makes broadcasting it safe.
    """
    table = read_stored(spark, path, schema, partitions, present)
    return table.join(F.broadcast(touched.select(*partitions).distinct()), partitions, "left_semi")


@dataclass(frozen=True)
class Workspace:
    """Paths of one deployment's stored tables under a root folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def archive(self) -> str:
        return self.path("archive")

    @property
    def raw(self) -> str:
        return self.path("raw_weather_hourly")

    @property
    def mart(self) -> str:
        return self.path("daily_conditions")

    @property
    def quarantine(self) -> str:
        return self.path("payload_quarantine")

    @property
    def ledger(self) -> str:
        return self.path("ingestion_runs")

    @property
    def report(self) -> str:
        return self.path("quality_report")


RAW_SCHEMA = weather.RAW_SCHEMA
MART_SCHEMA = T.StructType(
    [
        T.StructField("location_name", T.StringType()),
        T.StructField("valid_date", T.DateType()),
        T.StructField("hours_observed", T.LongType()),
        T.StructField("temp_min_c", T.DoubleType()),
        T.StructField("temp_max_c", T.DoubleType()),
        T.StructField("temp_avg_c", T.DoubleType()),
        T.StructField("precip_prob_max", T.IntegerType()),
        T.StructField("wind_avg_kmh", T.DoubleType()),
        T.StructField("wind_max_kmh", T.DoubleType()),
        T.StructField("daylight_temp_avg_c", T.DoubleType()),
        T.StructField("daylight_precip_prob_max", T.IntegerType()),
        T.StructField("commute_precip_prob_max", T.IntegerType()),
        T.StructField("commute_wind_max_kmh", T.DoubleType()),
        T.StructField("last_ingested_at", T.TimestampNTZType()),
    ]
)
