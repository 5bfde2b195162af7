"""Forecast payload documents: parsing with a fixed schema, and the append-only archive.

Bodies are parsed with ``from_json`` against a fixed schema, never inferred. A corrupt-record
column keeps truncated or non-object bodies visible instead of letting them look like empty
documents. The archive keeps every body unchanged, partitioned by source and UTC fetch day,
and each payload_id exactly once however often a write is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybrief import weather
from daybrief.functions.metrics import observed

PAYLOAD_COLUMNS = ["payload_id", "run_id", "location_name", "source", "fetched_at", "body"]

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
ARCHIVE_PARTITIONS = ["source", "ingest_date"]


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload_id; rows sharing a payload_id are copies."""
    return payloads.dropDuplicates(["payload_id"])


def length(array: Column) -> Column:
    """Number of elements; null for a null array whatever the session's ANSI setting."""
    return F.when(array.isNotNull(), F.size(array))


def number(value: Column) -> Column:
    """A JSON value as a double; null when it is not a number, also for a number in quotes."""
    kind = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(kind.isin("BIGINT", "DOUBLE", "DECIMAL"), F.try_variant_get(value, "$", "double"))


def numbers(values: Column) -> Column:
    """An array of JSON values as doubles; elements that are not numbers are null."""
    return F.transform(values, number)


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of a parsed frame where condition holds, with each document parsed once.

    A plain filter above the parse would be pushed below it with the parse expression copied
    into the predicate once per reference, parsing every document several times. A generator
    emitting zero or one row per input is not pushed through, so the parse runs once.
    """
    return df.select("*", F.explode(F.when(condition, F.array(F.lit(0)))).alias("_kept")).drop("_kept")


def parse(payloads: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body) and ``parsed`` (the body is a JSON object and nothing else).

    A repeated key keeps its last value; Spark reads this rule from the session while it parses, so
    it is switched on there. Coordinates and measures keep their JSON type (see ``number``). A field of another type than
    expected, such as text in place of an array, is null.
    """
    payloads.sparkSession.conf.set(REPEATED_KEYS, "true")
    body = F.from_json(
        F.col("body"),
        weather.PAYLOAD_BODY_SCHEMA,
        {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": weather.CORRUPT_COLUMN,
            "allowSingleQuotes": "false",
        },
    )
    # The parser stops behind the object; as an array's element, the body shows what follows it.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit(",0]"))) == 2
    field = F.col("_body").getField
    zone = F.when(F.schema_of_variant(field("timezone")) == "STRING", F.try_variant_get(field("timezone"), "$", "string"))
    hourly = [F.try_variant_get(field("hourly"), "$.time", "array<string>").alias("time")] + [
        F.try_variant_get(field("hourly"), f"$.{m}", "array<variant>").alias(m) for m in weather.MEASURE_FIELDS
    ]
    doc = F.struct(
        field("latitude").alias("latitude"),
        field("longitude").alias("longitude"),
        zone.alias("timezone"),
        F.struct(*hourly).alias("hourly"),
    )
    parsed = F.col("_body").isNotNull() & field(weather.CORRUPT_COLUMN).isNull() & alone
    return (
        payloads.withColumn("_body", body)
        .withColumns({"doc": doc, "parsed": F.coalesce(parsed, F.lit(False))})
        .drop("_body")
    )


def scan(payloads: DataFrame) -> DataFrame:
    """Typed view of every distinct payload; malformed bodies are kept in corrupt_body.

    Copies are dropped after parsing, so only the typed fields are shuffled, not whole documents.
    """
    p = parse(payloads)
    ok = F.col("parsed")

    def field(path: str) -> Column:
        return F.when(ok, F.col(f"doc.{path}"))

    time = field("hourly.time")
    typed = p.select(
        "payload_id",
        "parsed",
        number(field("latitude")).alias("latitude"),
        number(field("longitude")).alias("longitude"),
        field("timezone").alias("timezone"),
        time.alias("hourly_time"),
        *[numbers(field(f"hourly.{m}")).alias(m) for m in weather.MEASURE_FIELDS],
        F.coalesce(length(time), F.lit(0)).cast("int").alias("n_time"),
        F.when(~ok, F.col("body")).alias("corrupt_body"),
    )
    return distinct_payloads(typed)


def scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one JSON document per file (multi-line allowed) as payload rows named by file path."""
    files = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"), F.col("_metadata.file_path").alias("file_path")
    )
    return files


def create_archive(spark: SparkSession, path: str) -> None:
    """Create the archive if it does not exist yet (appending no rows leaves an existing one as is)."""
    spark.createDataFrame([], ARCHIVE_SCHEMA).write.mode("append").partitionBy(*ARCHIVE_PARTITIONS).parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive with its fixed schema."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def archive(spark: SparkSession, payloads: DataFrame, path: str) -> int:
    """Append payloads not yet archived; returns the number of rows appended.

    Already archived payload_ids are skipped with an anti join against the archive partitions of
    the same fetch days only: a retried payload has the same fetched_at, so its day partition is
    the only one that can hold it.
    """
    batch = distinct_payloads(payloads).select(
        *PAYLOAD_COLUMNS, F.to_date("fetched_at").alias("ingest_date")
    )
    create_archive(spark, path)
    existing = read_archive(spark, path)
    days = batch.select("source", "ingest_date").distinct()
    existing_ids = existing.join(days, ARCHIVE_PARTITIONS, "left_semi").select("payload_id")
    new = batch.join(existing_ids, "payload_id", "left_anti").select(*[f.name for f in ARCHIVE_SCHEMA.fields])
    seen = Observation("archived")
    counted = new.observe(seen, F.count(F.lit(1)).alias("rows"))
    counted.hint("rebalance", *ARCHIVE_PARTITIONS).write.mode("append").partitionBy(*ARCHIVE_PARTITIONS).parquet(path)
    return observed(seen, "rows")
