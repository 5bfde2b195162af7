"""Approximate nearest neighbours by counting collisions of single projections."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybrief.session import materialise
from daybrief.sources.tables import read_table

NEIGHBOURS = 5
BLOCK = 8192
QUERIES = 1024
WIDTH = 2.719
MISS = 0.1
RADII = (0.1, 0.2, 0.4, 0.6, 0.8, 1.0, 1.1, 1.2, 1.3, 1.4, 1.6, 2.0)


def _collides(width: float) -> float:
    """Chance that a Gaussian projection of two points one apart stays within half the width."""
    return math.erf(width / 2 / math.sqrt(2))


def projections_and_threshold(rows: int) -> tuple[int, int]:
    """How many projections to use, and how many must collide before a vector is verified.

    A vector within the radius is missed with probability MISS at most, and about 100 vectors
    beyond twice the radius are verified in vain.
    """
    near, far = _collides(WIDTH), _collides(WIDTH / 2)
    waste = math.log(2 / min(1.0, 100 / max(rows, 1)))
    miss = math.log(1 / MISS)
    count = math.ceil((math.sqrt(waste) + math.sqrt(miss)) ** 2 / (2 * (near - far) ** 2))
    ratio = math.sqrt(waste / miss)
    return count, math.ceil((ratio * near + far) / (1 + ratio) * count)


class CollisionIndex:
    """One sorted array per random projection over a block of unit vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.vectors = vectors
        count, self.threshold = projections_and_threshold(len(vectors))
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], count))
        places = vectors @ self.lines
        self.order = np.argsort(places, axis=0, kind="stable").T.astype(np.int32).copy()
        self.places = np.take_along_axis(places.T, self.order, axis=1)

    def search(self, query: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the verified vectors; they hold the `wanted` nearest, bar rare misses.

        Windows centred on the query's projections widen radius by radius. The search ends when
        the wanted number of verified vectors lies within the radius.
        """
        total = len(self.vectors)
        centre = query @ self.lines
        low = high = np.array([np.searchsorted(p, c) for p, c in zip(self.places, centre, strict=True)])
        hits, done = np.zeros(total, np.int64), np.zeros(total, bool)
        rows, cosines = np.empty(0, np.int64), np.empty(0)
        for radius in RADII:
            reach = WIDTH * radius / 2
            left = np.array([np.searchsorted(p, c - reach) for p, c in zip(self.places, centre, strict=True)])
            right = np.array([np.searchsorted(p, c + reach, "right") for p, c in zip(self.places, centre, strict=True)])
            fresh = [o[a:b] for o, a, b in zip(self.order, left, low, strict=True)]
            fresh += [o[a:b] for o, a, b in zip(self.order, high, right, strict=True)]
            hits += np.bincount(np.concatenate(fresh), minlength=total)
            low, high = left, right
            new = np.nonzero((hits >= self.threshold) & ~done)[0]
            if len(new):
                done[new] = True
                near = (self.vectors @ query)[new] if len(new) > total // 8 else self.vectors[new] @ query
                rows, cosines = np.append(rows, new), np.append(cosines, near)
            if (cosines >= 1 - radius * radius / 2).sum() >= wanted:
                return rows, cosines
        return np.arange(total), self.vectors @ query


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    flat = np.asarray(column.combine_chunks().flatten(), float).reshape(len(column), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _search_block(left: pa.Table, right: pa.Table, neighbours: int) -> pa.Table:
    """The nearest vectors of one block for one set of queries."""
    found: list[tuple[int, int, float]] = []
    if left.num_rows and right.num_rows:
        index, ids = CollisionIndex(_unit(left["vector"])), left["ids"].to_pylist()
        for name, query in zip(right["id"].to_pylist(), _unit(right["vector"]), strict=True):
            rows, cosines = index.search(query, neighbours + 1)
            keep = min(len(rows), neighbours + 1)
            edge = np.partition(cosines, len(rows) - keep)[len(rows) - keep]
            near = [(-c, i) for r, c in zip(rows[cosines >= edge], cosines[cosines >= edge], strict=True) for i in ids[r] if i != name]
            found += [(name, i, -c) for c, i in sorted(near)[:neighbours]]
    columns = list(zip(*found, strict=True)) or [(), (), ()]
    kinds = (pa.int64(), pa.int64(), pa.float64())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["query_id", "vec_id", "score"])


def nearest(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """The `neighbours` vectors with the largest cosine to each query, but for the query's own id.

    Equal vectors are indexed once with their smallest ids, which keeps the result whole however
    many rows share a vector. The index is cut into blocks of bounded size; every set of queries
    meets every block, and the best of all blocks are ranked, ties to the smaller id. Vectors that
    are null or zero, or hold null or non-finite parts, take no part; vectors are only compared
    with others of their length. A repeated id counts once for each different vector.
    """
    usable = F.expr("size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x != 0)")

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(usable)

    by_vector = Window.partitionBy("v").orderBy("id")
    kept = clean(vectors).distinct().withColumn("nth", F.row_number().over(by_vector)).where(F.col("nth") <= neighbours + 1)
    index = materialise(kept.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    asked = materialise(clean(queries).distinct())
    blocks = max(1, math.ceil(index.count() / BLOCK))
    sets = max(1, math.ceil(asked.count() / QUERIES))
    left = index.select(
        F.size("v").alias("size"), F.pmod(F.xxhash64("v"), F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(sets - 1))).alias("set"), F.col("v").alias("vector"), "ids",
    )
    right = asked.select(
        F.size("v").alias("size"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.pmod(F.xxhash64("id"), F.lit(sets)).cast("int").alias("set"), F.col("v").alias("vector"), "id",
    )
    keys = ["size", "block", "set"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda a, b: _search_block(a, b, neighbours), "query_id bigint, vec_id bigint, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings to every 50th one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
