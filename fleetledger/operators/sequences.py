"""Order-dependent computations that stay parallel under key skew.

A window partitioned by job sends all rows of the busiest job to one task. To avoid this, each key's
rows are split into contiguous *slices*. Windows run within a slice, and the state carried over from
preceding slices (the *prefix*) is computed from one summary row per slice and joined back.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from fleetledger.functions.basic import all_not_null, as_column, zero_if_null
from fleetledger.scratch import materialize

Order = Sequence[Column | str]

_SLICE, _SLICE_HASH = "_slice", "_slice_hash"
# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results over two adjacent row ranges can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    """Return an aggregate for the sum of the preceding values, or 0 if there are none."""
    return MergeableAggregate(
        as_column(value),
        F.sum,
        lambda left, right: zero_if_null(left) + zero_if_null(right),
    )


def running_max(value: Column | str) -> MergeableAggregate:
    """Return an aggregate for the maximum of the preceding values.

    For a struct whose leading fields are the sort columns, this is the most recent value.
    """
    return MergeableAggregate(as_column(value), F.max, greatest)


def running_min(value: Column | str) -> MergeableAggregate:
    """Return an aggregate for the minimum of the preceding values."""
    return MergeableAggregate(as_column(value), F.min, least)


def scan(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Order,
    *,
    slice_by: Column | None = None,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the key's preceding rows (an exclusive scan).

    ``key`` must be non-null and ``order_by`` must be unique within a key. Pass ``slice_by`` if an
    expression is non-decreasing in sort order and has a bounded number of rows per value.
    Otherwise, equal-sized slices are found by sampling, which costs an extra pass over the data.
    """
    sliced = (
        rows.withColumn(_SLICE, slice_by)
        if slice_by is not None
        else _split_into_slices(rows, key, order_by)
    )
    # Spark infers this filter from the join below, but only for the summaries. Applying it to both
    # branches keeps their plans consistent, so that they reuse any upstream shuffle.
    sliced = sliced.filter(all_not_null(*key, _SLICE))
    # Sorting is much faster with a numeric leading key than with a server name.
    sliced = sliced.withColumn(_SLICE_HASH, xxhash64(*key, _SLICE))
    slice_key = [_SLICE_HASH, *key, _SLICE]
    frame_bounds = (Window.unboundedPreceding, -1)
    slice_window = Window.partitionBy(*key).orderBy(_SLICE).rowsBetween(*frame_bounds)
    row_window = (
        Window.partitionBy(*slice_key).orderBy(*order_by).rowsBetween(*frame_bounds)
    )

    summaries = sliced.groupBy(*slice_key).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    prefix_cols = {f"_carried_{name}": name for name in aggregates}
    prefixes = summaries.select(
        *slice_key,
        *[
            aggregates[name].aggregate(col(name)).over(slice_window).alias(prefix_col)
            for prefix_col, name in prefix_cols.items()
        ],
    ).dropna(how="all", subset=list(prefix_cols))
    if slice_by is None:
        # Only keys spanning a slice boundary have a prefix: at most one row per shuffle partition.
        prefixes = broadcast(prefixes)
        sliced = _repartition_by_slice(sliced)

    local_aggs = {
        name: agg.aggregate(agg.value).over(row_window)
        for name, agg in aggregates.items()
    }
    merged_aggs = {
        name: aggregates[name].merge(col(prefix_col), col(name))
        for prefix_col, name in prefix_cols.items()
    }
    return (
        sliced.withColumns(local_aggs)
        .join(prefixes, slice_key, "left")
        .withColumns(merged_aggs)
        .drop(_SLICE_HASH, _SLICE, *prefix_cols)
    )


def with_trailing_values(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    size: int,
    output_col: str,
) -> DataFrame:
    """Add an array of the non-null values in the key's preceding ``size`` rows, oldest first."""
    sliced = _split_into_slices(rows, key, order_by)
    slice_key = [*key, _SLICE]
    newest_first = [desc(column) for column in order_by]
    slice_tails = (
        top_per_key(sliced, slice_key, newest_first, size, "_age")
        .groupBy(*slice_key)
        .agg(
            sort_array(collect_list(struct("_age", value_col)), asc=False)[
                value_col
            ].alias("_tail")
        )
    )
    # No slice is empty, so looking ``size`` slices back always finds enough values.
    slice_window = Window.partitionBy(*key).orderBy(_SLICE).rowsBetween(-size, -1)
    prefix_values = _last_elements(
        flatten(collect_list("_tail").over(slice_window)), size
    )
    prefixes = slice_tails.select(*slice_key, prefix_values.alias("_carried")).filter(
        F.size("_carried") > 0
    )

    row_window = (
        Window.partitionBy(*slice_key).orderBy(*order_by).rowsBetween(-size, -1)
    )
    return (
        _repartition_by_slice(sliced)
        .withColumn(output_col, collect_list(value_col).over(row_window))
        # Safe to broadcast: at most one prefix of ``size`` values per shuffle partition.
        .join(broadcast(prefixes), slice_key, "left")
        .withColumn(
            output_col,
            _last_elements(coalesce(concat("_carried", output_col), output_col), size),
        )
        .drop(_SLICE, "_carried")
    )


def number_rows(rows: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers in sort order, avoiding a single-partition sort."""
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_rows.withColumns({_SLICE: spark_partition_id(), output_col: position})
    )
    # Safe to collect: one count per shuffle partition, regardless of input size.
    sizes = dict(indexed.groupBy(_SLICE).count().collect())
    ordered_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offsets = lit(list(itertools.accumulate(ordered_sizes, initial=1)))
    return indexed.withColumn(output_col, col(output_col) + get(offsets, _SLICE)).drop(
        _SLICE
    )


def last_key(existing_rows: DataFrame, id_col: str) -> int:
    """Return the maximum ID in ``id_col``, or 0 if there are no positive IDs."""
    return existing_rows.agg(greatest(F.max(id_col), lit(0))).first()[0]


def assign_keys_after(
    new_rows: DataFrame, last_id: int, id_col: str, order_by: Order
) -> DataFrame:
    """Assign consecutive surrogate keys in ``id_col``, starting at ``last_id + 1``."""
    return number_rows(new_rows, order_by, id_col).withColumn(
        id_col, col(id_col) + last_id
    )


def assign_keys(
    new_rows: DataFrame, existing_rows: DataFrame, id_col: str, order_by: Order
) -> DataFrame:
    """Assign consecutive surrogate keys in ``id_col``, starting after the maximum existing ID."""
    return assign_keys_after(
        new_rows, last_key(existing_rows, id_col), id_col, order_by
    )


def top_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so a skewed key
    contributes at most ``limit`` rows per partition.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)


def first_per_key(rows: DataFrame, key: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key in sort order."""
    return top_per_key(rows, key, order_by, 1, "_rank").drop("_rank")


def _split_into_slices(
    rows: DataFrame, key: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition rows into equal slices, materialized because the boundaries are sampled."""
    partitioned = rows.repartitionByRange(*key, *order_by)
    return materialize(partitioned.withColumn(_SLICE, spark_partition_id()))


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition :func:`_split_into_slices` output by slice ID.

    Hash partitioning could assign several slices to the same partition, causing skew.
    """
    num_slices = len(sliced.inputFiles())
    return sliced.repartitionById(max(num_slices, 2), _SLICE)


def _last_elements(array: Column, count: int) -> Column:
    return F.slice(array, greatest(F.size(array) - count + 1, lit(1)), count)
