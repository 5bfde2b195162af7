"""Token counts of whole documents by a two-tier lookup of pre-token lengths."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.llm.pretokens import piece_table
from daybrief.llm.tables import documents, whole_text

TABLE_SIZE = 20_000
_TRACKED = 40_000
_FAN_IN = 256


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment names; every worker has that folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def frequent_pretokens(texts: DataFrame, size: int = TABLE_SIZE) -> list[str]:
    """About the `size` most frequent pre-tokens of all texts in column `text`.

    Each task keeps a heavy-hitter sketch of bounded size, so no pre-token is shuffled; the
    sketches are merged in groups, then once more.
    """
    seen = texts.select(
        (F.spark_partition_id() % _FAN_IN).alias("part"), F.explode(F.split("text", " ")).alias("piece")
    ).where("length(piece) between 1 and 64")
    sketches = seen.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(piece, {_TRACKED})").alias("sketch"))
    merged = sketches.groupBy(F.col("part") < 0).agg(F.expr(f"approx_top_k_combine(sketch, {_TRACKED})").alias("sketch"))
    rows = merged.selectExpr(f"inline(approx_top_k_estimate(sketch, {size}))").select("item").collect()
    return [row.item for row in rows if row.item is not None]


def count_tokens(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024
) -> DataFrame:
    """n_bytes, n_tokens and over_limit of every document, equal to encoding each whole text.

    The lengths of the most frequent pre-tokens go to all workers as one table of fixed size.
    Other pre-tokens are encoded once per worker and remembered in a cache of bounded size.
    A null text counts as empty (0 tokens), a null or repeated id keeps one result per row, and
    an empty table gives an empty result. Other columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    lengths = piece_table(tokenizer, len)
    frequent = lengths.values_by_piece(frequent_pretokens(texts)) if lengths.apart else {}
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(tokenizer, len)
        table.start_from(shared.value)
        for batch in batches:
            totals = [sum(table.values_of(text.as_py())) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n_bytes"], pa.array(totals, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    id_type = texts.schema["id"].dataType.simpleString()
    found = texts.withColumn("n_bytes", F.octet_length("text").cast("long")).mapInArrow(
        counted, f"id {id_type}, n_bytes bigint, n_tokens bigint"
    )
    return found.select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document takes, and whether that exceeds a context of 1,024."""
    return count_tokens(documents(spark, folder), tokenizer_file())
