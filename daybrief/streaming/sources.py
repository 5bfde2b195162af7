"""Streaming sources over a landing folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_files(
    spark: SparkSession, folder: str, pattern: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files of folder whose names match pattern, oldest first.

    The schema is fixed; max_files bounds how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
