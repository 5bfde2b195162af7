"""Idempotent keyed upsert and the raw table's write contract.

The upsert replaces whole rows: every target row whose key is in the batch is dropped, the batch
is appended, and keys the batch lacks keep their rows. It is an anti join plus a union, so a
small batch is broadcast by adaptive execution and the large target is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from daybrief import weather
from daybrief.operators.latest import latest_by
from daybrief.sources import store


def upsert(target: DataFrame, batch: DataFrame, observation: Observation | None = None) -> DataFrame:
    """target rows whose key is not in batch, plus every batch row (raw columns, whole rows).

    A null in the batch replaces a value. An empty batch returns the target unchanged. With an
    observation, the number of batch rows merged is reported as ``batch_rows`` once the result
    is computed.
    """
    rows = batch.select(*weather.RAW_COLUMNS)
    if observation is not None:
        rows = rows.observe(observation, F.count(F.lit(1)).alias("batch_rows"))
    keys = batch.select(*weather.KEY)
    kept = target.select(*weather.RAW_COLUMNS).join(keys, weather.KEY, "left_anti")
    return kept.unionByName(rows)


def restate(
    log: DataFrame, batch: DataFrame, observation: Observation | None = None, n_rows: int | None = None
) -> DataFrame:
    """The newest row per key of log, replaced by the batch's row where the batch has the key.

    The same rows as ``upsert`` onto the resolved log, found in one pass: a key's rows of both
    sides are compared once, so the log crosses the network once and is written from there. log is
    a readings log or a raw table; the batch holds a key once. The result carries partition columns.
    n_rows is the number of rows of both sides, if known; tasks then keep their size.
    """
    rows = batch.select(*weather.RAW_COLUMNS)
    if observation is not None:
        rows = rows.observe(observation, F.count(F.lit(1)).alias("batch_rows"))
    version = [c for c in weather.READING_VERSION if c in log.columns]
    old = log.select(*weather.RAW_COLUMNS, *[c for c in version if c not in weather.RAW_COLUMNS], F.lit(False).alias("_loaded"))
    both = old.unionByName(rows.withColumn("_loaded", F.lit(True)), allowMissingColumns=True)
    order = [F.col(c).desc() for c in ["_loaded", *version]]
    latest = latest_by(store.settle(both, "valid_at", n_rows), [*store.SETTLED, *weather.KEY], order)
    return latest.select(*weather.RAW_COLUMNS, *store.PARTITIONS)


def contract_violations(rows: DataFrame, load: str = "source_run_id") -> DataFrame:
    """Rows that would break the raw table's write contract, per load.

    duplicate_key: a (load, location_name, valid_at) held by more than one distinct row of the
    load (exact repeats count once). null_key: a distinct row with a null key or lineage value.
    """
    key_cols = [load, *weather.KEY]
    # Brought together first, both steps below work on one small part of the rows at a time.
    # Rows that are settled by day already stay where they are.
    place = [c for c in store.SETTLED if c in rows.columns]
    distinct = (rows if place else rows.repartition(*key_cols)).dropDuplicates()
    dup = (
        distinct.groupBy(*place, *key_cols)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .select(*key_cols, F.lit("duplicate_key").alias("violation"), "n_rows")
    )
    nulls = F.lit(False)
    for c in [*weather.KEY, *weather.LINEAGE]:
        nulls = nulls | F.col(c).isNull()
    null_key = distinct.filter(nulls).select(*key_cols, F.lit("null_key").alias("violation"), F.lit(1).cast("bigint").alias("n_rows"))
    return dup.unionByName(null_key).select(load, *weather.KEY, "violation", "n_rows")


def block_violating_loads(batch: DataFrame, violations: DataFrame, load: str = "source_run_id") -> DataFrame:
    """The batch without the loads that broke the contract, rows without a load id included."""
    if violations.isEmpty():
        return batch
    bad = violations.select(F.col(load).alias("_load")).distinct()
    return batch.join(bad, F.col(load).eqNullSafe(F.col("_load")), "left_anti")


def compare_tables(first: DataFrame, second: DataFrame) -> DataFrame:
    """One row that tells whether a repeated load left the raw table as it was.

    Row counts of both tables, keys that second holds more than once, and rows whose key or measures
    only one of them has, counted both ways. All figures come from one pass over both tables.
    """
    columns = [*weather.KEY, *weather.MEASURES]

    def counted(df: DataFrame, n_first: int, n_second: int) -> DataFrame:
        return df.select(*columns, F.lit(n_first).alias("n_first"), F.lit(n_second).alias("n_second"))

    rows = store.settle(counted(first, 1, 0).unionByName(counted(second, 0, 1)), "valid_at")
    sums = [F.sum(n).alias(n) for n in ("n_first", "n_second")]
    keys = (
        rows.groupBy(*store.SETTLED, *columns)
        .agg(*sums)
        .withColumn("changed", F.abs(F.col("n_first") - F.col("n_second")))
        .groupBy(*store.SETTLED, *weather.KEY)
        .agg(*sums, F.sum("changed").alias("changed"))
    )

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0))

    figures = keys.agg(
        total("n_first").alias("rows_after_first"),
        total("n_second").alias("rows_after_second"),
        F.count_if(F.col("n_second") > 1).alias("duplicate_keys"),
        total("changed").alias("changed_rows"),
    )
    same = F.col("rows_after_first") == F.col("rows_after_second")
    return figures.withColumn("passed", same & (F.col("duplicate_keys") == 0) & (F.col("changed_rows") == 0))
