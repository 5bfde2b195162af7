"""Stored tables: partitions that are new to a table are computed and written once."""

from pyspark.sql import functions as F

from daybrief.sources import store
from tests.rows import RAW_SCHEMA, day_rows


def test_new_partitions_are_computed_once(spark, tmp_path):
    path, seen = str(tmp_path / "raw"), spark.sparkContext.accumulator(0)

    def note(temperature):
        seen.add(1)
        return temperature

    rows = [r[:7] for r in day_rows("A", "2026-03-01") + day_rows("B", "2026-03-02")]
    df = store.with_partitions(spark.createDataFrame(rows, RAW_SCHEMA), "valid_at")
    noted = df.withColumn("temperature_c", F.udf(note, "double")("temperature_c"))
    store.create_table(spark, path, store.RAW_SCHEMA)
    store.rewrite_partitions(spark, noted, df.select(*store.PARTITIONS), path, "first", store.RAW_SCHEMA)
    assert store.read_stored(spark, path, store.RAW_SCHEMA).count() == 48
    assert seen.value == 48
