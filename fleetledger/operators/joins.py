"""Joins that preserve parallelism when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fleetledger.functions.clock import DAY, period_number
from fleetledger.operators.sequences import running_max, scan

_ROWS_PER_TILE = 256


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one or a few rows per key.

    Spark broadcasts the lookup table if its measured size is small, and otherwise splits skewed
    partitions. Skew splitting applies only if the join does not share a shuffle with an aggregation
    on the same key. Adding the key's hash to the join key ensures the join has its own shuffles.
    """
    for name in key:
        if df.schema[name].dataType != lookup.schema[name].dataType:
            raise TypeError(
                f"Key {name} must have one type on both sides, or its hashes differ"
            )
    key_hash = xxhash64(*key)
    df, lookup = (side.withColumn("_key_hash", key_hash) for side in (df, lookup))
    return df.join(lookup, ["_key_hash", *key], how).drop("_key_hash")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the data, so neither side is broadcast.

    Spark estimates size from compressed files, so it can collect tables many times larger than the
    broadcast threshold, and does so again in every iteration of a loop.
    """
    return df.hint("merge")


def asof_join(
    events: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    event_time: str,
    version_time: str,
) -> DataFrame:
    """Left join each event to the latest version of its key at or before the event time.

    Versions must be unique per key and timestamp. Both inputs are unioned into one timeline to
    avoid a pairwise join. Event times are deduplicated, which keeps each key's daily slice small.
    """
    attributes = [
        column for column in versions.columns if column not in (*key, version_time)
    ]
    changes = versions.select(
        *key,
        col(version_time).alias("_at"),
        struct(version_time, *attributes).alias("_version"),
    )
    probes = events.select(*key, col(event_time).alias("_at")).distinct()
    timeline = changes.unionByName(probes, allowMissingColumns=True)
    is_probe = col("_version").isNull()
    forward_filled = scan(
        timeline,
        key,
        ["_at", is_probe],
        slice_by=period_number("_at", DAY),
        _then=running_max("_version"),
    )
    matches = forward_filled.filter(is_probe).select(
        *key, col("_at").alias(event_time), "_then.*"
    )
    return lookup_join(events, matches, [*key, event_time], "left")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    rows_per_tile: int = _ROWS_PER_TILE,
) -> DataFrame:
    """Perform a salted inner join for keys that are skewed on both sides.

    Adaptive query execution splits partitions by input size, but a few thousand rows on each side
    of one key are a small input with a large output. Right rows are therefore salted into tiles and
    left rows are replicated to each tile, which distributes a hot key across multiple tasks.
    """
    key = list(key)
    tile_counts = right.groupBy(key).agg(
        ceil(count("*") / rows_per_tile).alias("_tiles")
    )
    salted = lookup_join(right, tile_counts, key).withColumn(
        "_tile", pmod(xxhash64(*right.columns), "_tiles")
    )
    tile_ids = explode(sequence(lit(0), col("_tiles") - 1))
    replicated = lookup_join(left, tile_counts, key).withColumn("_tile", tile_ids)

    # An explicit partition count prevents Spark from coalescing these small partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_key = [*key, "_tile"]
    matches = replicated.repartition(num_partitions, *salted_key).join(
        salted.repartition(num_partitions, *salted_key), salted_key
    )
    return matches.drop("_tile", "_tiles")
