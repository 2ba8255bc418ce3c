"""Exact medians computed without collecting all of a key's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get

from fleetledger.functions.basic import int_divide
from fleetledger.operators.joins import lookup_join
from fleetledger.operators.sequences import scan, total

_VALUES_PER_SLICE = 1 << 14


def exact_median(
    value_counts: DataFrame, key: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of an integer column per key.

    ``value_counts`` has one row per key and value, with its frequency in ``n``. For an even count,
    the two middle values are averaged. Spark's built-in ``median`` merges all of a key's counts in
    one task's memory, so this uses cumulative sums instead.
    """
    histogram = value_counts.filter(col(value_col).isNotNull()).select(
        *key, value_col, "n"
    )
    group_sizes = histogram.groupBy(*key).agg(F.sum("n").alias("size"))
    slice_id = int_divide(value_col, _VALUES_PER_SLICE)
    ranked = scan(histogram, key, [value_col], slice_by=slice_id, smaller=total("n"))
    is_middle = col("size").between(2 * col("smaller"), 2 * (col("smaller") + col("n")))
    return (
        lookup_join(ranked, group_sizes, key)
        .filter(is_middle)
        .groupBy(*key)
        .agg(avg(value_col).alias(output_col))
    )


def sorted_array_median(values: Column | str) -> Column:
    """Return the median of a small sorted array, or null if it is empty."""
    size = F.size(values)
    lower_idx = int_divide(size - 1, 2).cast("int")
    upper_idx = int_divide(size, 2).cast("int")
    return (get(values, lower_idx) + get(values, upper_idx)) / 2
