"""Input tables of a data folder, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("places", "readings", "payloads", "run_log", "profiles", "brief_requests")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one input table. Column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(folder, name))
