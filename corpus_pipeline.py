"""From raw documents to training sequences: clean, deduplicate, decontaminate and pack.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.llm.decontaminate import find_passages
from daybrief.llm.packing import pack
from daybrief.llm.simhash_dedup import near_duplicates
from daybrief.llm.tables import documents, fold_of
from daybrief.llm.token_counts import tokenizer_file
from daybrief.llm.toxicity import learn_toxicity
from daybrief.session import new_workspace
from daybrief.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    model = learn_toxicity(docs, read_table(spark, folder, "labels").where(fold_of("doc_id") != 0))
    return docs.where(model.column(F.col("text")) < 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Documents without an id stay, and so do rows repeated under the id that is kept.
    """
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    leaks = find_passages(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored and read again."""
    docs, workspace = documents(spark, sf_dir), new_workspace(spark, "corpus")
    for name, stage in STAGES:
        path = f"{workspace}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
