"""Tests that row deduplication is equivalent to ``distinct``."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from fleetledger.operators import copies


@pytest.mark.parametrize("in_ranges", [False, True])
def test_removes_duplicates_and_spreads_hot_key_across_partitions(
    spark, many_slices, in_ranges
):
    skewed_key = when(col("id") % 3 > 0, col("id") % 3000)
    df = spark.range(60_000).select(
        skewed_key.alias("key"), (col("id") % 6000).alias("value")
    )
    deduplicated_df = copies.deduplicate(df, ["key"], in_ranges=in_ranges)
    rows = deduplicated_df.withColumn("task", spark_partition_id()).collect()
    assert sorted((row.value, row.key) for row in rows) == [
        (value, value % 3000 if value % 3 else None) for value in range(6000)
    ]
    assert len({row.task for row in rows if row.key is None}) == 8
