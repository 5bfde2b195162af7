"""Corpus tables of a data folder and the column rules all corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.session import new_workspace
from daybrief.sources.tables import read_table

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def whole_text(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def fold_of(column: str = "doc_id", folds: int = 5) -> Column:
    """A stable fold number from 0 for splitting rows into training and held-out parts."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def stored(df: DataFrame) -> DataFrame:
    """Write df once as Parquet under the shared checkpoint folder and continue from the written table.

    The files of its shuffles are dropped as soon as the table is written, so a job of several large
    steps never holds the shuffles of all of them on disk. The table stays with its workspace.
    """
    spark, path = df.sparkSession, new_workspace(df.sparkSession, "corpus")
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
