"""Deduplicate wide tables in a single shuffle, with a bounded number of rows per task.

A plain ``distinct`` first holds each input partition in memory, which can mean millions of rows for
highly compressed files. Its output is also not partitioned by key, so the next step shuffles again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

_ROWS_PER_TASK = 400_000
_BUCKETS = 4096
_MIN_HOT_KEY_ROWS = 10_000


def deduplicate(
    df: DataFrame, key: Sequence[str], *, in_ranges: bool = False
) -> DataFrame:
    """Return distinct rows, hash-partitioned by ``key``, or range-partitioned if ``in_ranges``.

    Entire rows are compared, so the key may be non-unique or null. An initial count detects skew.
    Rows in skewed key buckets bypass the repartition and are combined map-side before shuffling.
    """
    bucket = pmod(xxhash64(*key), _BUCKETS)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(math.ceil(total_rows / _ROWS_PER_TASK), shuffle_partitions)

    def repartition_by_key(subset: DataFrame) -> DataFrame:
        repartition = subset.repartitionByRange if in_ranges else subset.repartition
        # Omitting the partition count lets Spark coalesce the partitions of a small table.
        return (
            repartition(num_partitions, *key)
            if num_partitions > shuffle_partitions
            else repartition(*key)
        )

    skew_threshold = total_rows / _BUCKETS + max(
        total_rows / num_partitions, _MIN_HOT_KEY_ROWS
    )
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    if not skewed_buckets:
        return repartition_by_key(df).distinct()
    is_skewed = bucket.isin(skewed_buckets)
    return (
        repartition_by_key(df.filter(~is_skewed))
        .distinct()
        .union(df.filter(is_skewed).distinct())
    )
