"""Fill-in-the-middle training texts, cut at token boundaries that a learned rank index finds."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.llm.tables import documents, whole_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
#: Per cent of the texts that are rearranged, and of those the per cent that begin with the suffix.
RATE, SUFFIX_FIRST = 50, 80
#: The largest distance of a boundary from its segment's line; residuals then fit in one signed byte.
ERROR = 120


def token_ends(text: str) -> np.ndarray:
    """Where each token ends, in code points: a word with the white space before it, or white space at the end."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    space = (points == 0x20) | (points - 9 < 5)
    ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    return np.append(ends, len(points)) if len(points) else ends


class RankIndex:
    """From a boundary's rank to its offset: straight segments and a residual for each boundary.

    A segment grows while one line through its first boundary stays within `error` of all its
    boundaries. A lookup finds the segment, predicts the offset and adds the stored residual,
    which makes it exact. Evenly spaced text needs few segments, so the index holds little more
    than one byte for each boundary.
    """

    def __init__(self, offsets: np.ndarray, error: int = ERROR):
        self.first_ranks, self.first_offsets, self.slopes = [], [], []
        residuals = np.empty(len(offsets), np.int8)
        start, window = 0, 256
        while start < len(offsets):
            ahead = offsets[start + 1 : start + 1 + window] - offsets[start]
            ranks = np.arange(1, len(ahead) + 1)
            low = np.maximum.accumulate((ahead - error) / ranks)
            high = np.minimum.accumulate((ahead + error) / ranks)
            held = int(np.searchsorted(low > high, True))
            if held == len(ahead) and start + 1 + held < len(offsets):
                window *= 2
                continue
            slope = float(low[held - 1] + high[held - 1]) / 2 if held else 0.0
            self.first_ranks.append(start)
            self.first_offsets.append(int(offsets[start]))
            self.slopes.append(slope)
            residuals[start] = 0
            residuals[start + 1 : start + 1 + held] = ahead[:held] - np.floor(slope * ranks[:held]).astype(np.int64)
            start, window = start + 1 + held, max(256, held)
        self.residuals = residuals

    def __getitem__(self, rank: int) -> int:
        """The offset of the boundary with this rank."""
        at = bisect_right(self.first_ranks, rank) - 1
        predicted = self.first_offsets[at] + int(np.floor(self.slopes[at] * (rank - self.first_ranks[at])))
        return predicted + int(self.residuals[rank])


def draws(key: str, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]


def rearranged(text: str, key: str, seed: int) -> tuple[int, str, str, int | None, int | None]:
    """Number of tokens, form, output, and the lengths of prefix and middle in code points."""
    ends = token_ends(text)
    n = len(ends)
    one, two, three, four = draws(key, seed)
    if not text or three % 100 >= RATE or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", text, None, None
    index = RankIndex(np.concatenate([[0], ends]))
    low, high = (index[rank] for rank in sorted((one % (n + 1), two % (n + 1))))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if four % 100 < SUFFIX_FIRST:
        return n, "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", low, high - low
    return n, "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", low, high - low


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1).getItem
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(part(1), part(3), part(2)))
        .otherwise(F.concat(part(2), part(3), part(1)))
    )


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """Move the middle of about half of the texts to their end, so that a model learns to fill gaps.

    Returns id, n (tokens), form (plain, psm or spm), output, prefix_chars and middle_chars. The
    cuts depend on the seed and the id alone, so any run gives the same outputs. A null text is
    empty; empty texts and those that contain one of the marks stay plain. A null id is drawn like
    an empty one, repeated ids give one row each, and an empty table gives none. Other columns are
    ignored, whatever their names.
    """

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch["key"].to_pylist(), batch["text"]
            rows = [rearranged(text.as_py(), key, seed) for key, text in zip(keys, texts, strict=True)]
            columns = [[row[i] for row in rows] for i in range(5)]
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True))],
                ["id", "n", "form", "output", "prefix_chars", "middle_chars"],
            )

    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"),
        whole_text(text_col).alias("text"),
    )
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        arrange, f"id {id_type}, n bigint, form string, output string, prefix_chars bigint, middle_chars bigint"
    ).withColumnRenamed("id", id_col)


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's training text and of the text restored from it."""
    texts = fill_in_middle(documents(spark, folder))
    return texts.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
