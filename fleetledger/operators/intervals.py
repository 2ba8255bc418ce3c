"""Count each interval's overlaps with the spans of another table and find the longest one.

Keys with few concurrent spans use a range join bucketed by hour. That join grows quadratically for
keys with many concurrent spans, so those use a sweep-line algorithm, which computes the same
results from running aggregates without enumerating pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    count,
    explode,
    extract,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from fleetledger.functions.basic import as_column, int_divide
from fleetledger.functions.clock import HOUR, period_number
from fleetledger.operators.joins import lookup_join
from fleetledger.operators.sequences import running_max, running_min, scan, total
from fleetledger.scratch import materialize

# A power of two above a million, so that the low bits of a whole second are all zero.
_TICKS_PER_SECOND = 1 << 20
_TICK_BITS = 60


def to_ticks(timestamp: Column | str) -> Column:
    """Encode a timestamp as a positive integer, preserving order and whole-second differences."""
    microsecond = (extract(lit("SECOND"), as_column(timestamp)) % 1 * 1_000_000).cast(
        "long"
    )
    return (
        period_number(timestamp, 1) * _TICKS_PER_SECOND
        + microsecond
        + _TICKS_PER_SECOND
    )


def find_longest_overlaps(
    probes: DataFrame, spans: DataFrame, key: Sequence[str], sweep_threshold: int = 128
) -> DataFrame:
    """Return overlap statistics for each distinct probe that overlaps a span with the same key.

    Both inputs have the key and a closed interval from ``start`` to ``end`` (see :func:`to_ticks`),
    and spans have a ``label``. The result adds the number of ``overlaps`` and the whole ``seconds``
    and ``label`` of the longest, breaking ties by smallest label. Keys with more than
    ``sweep_threshold`` distinct spans in any hour use the sweep-line algorithm instead of the range
    join. The threshold affects only performance.
    """
    key = list(key)
    probes = probes.select(*key, "start", "end").distinct()
    spans = materialize(
        spans.groupBy(*key, "start", "end").agg(
            count("*").alias("copies"), F.min("label").alias("label")
        )
    )
    hourly_counts = _explode_by_hour(spans).groupBy(*key, "hour").count()
    hot_keys = materialize(
        hourly_counts.filter(col("count") > sweep_threshold).select(key).distinct()
    )

    def filter_by_hot_keys(how: str) -> list[DataFrame]:
        return [lookup_join(df, hot_keys, key, how) for df in (probes, spans)]

    overlaps = _join_by_hour(*filter_by_hot_keys("left_anti"), key)
    if not hot_keys.isEmpty():
        overlaps = overlaps.unionByName(
            _sweep_overlaps(*filter_by_hot_keys("left_semi"), key)
        )
    seconds = -col("best.minus_seconds")
    return overlaps.select(
        *key, "start", "end", "overlaps", seconds.alias("seconds"), "best.label"
    )


def _explode_by_hour(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "hour", explode(sequence(_hour_bucket("start"), _hour_bucket("end")))
    )


def _hour_bucket(tick: Column | str) -> Column:
    return int_divide(tick, HOUR * _TICKS_PER_SECOND)


def _overlap_sort_key(length: Column, label: Column | str) -> Column:
    """Build a sort key ordering by whole seconds of overlap descending, then label ascending."""
    minus_seconds = -int_divide(length, _TICKS_PER_SECOND)
    return struct(minus_seconds.alias("minus_seconds"), as_column(label).alias("label"))


def _join_by_hour(probes: DataFrame, spans: DataFrame, key: list[str]) -> DataFrame:
    """Join on hour buckets, counting each pair only in the hour in which its overlap begins."""
    hourly_spans = _explode_by_hour(spans).withColumnsRenamed(
        {"start": "span_start", "end": "span_end"}
    )
    overlap_start = greatest("start", "span_start")
    overlap_end = least("end", "span_end")
    return (
        lookup_join(_explode_by_hour(probes), hourly_spans, [*key, "hour"])
        .filter(
            (overlap_start <= overlap_end)
            & (_hour_bucket(overlap_start) == col("hour"))
        )
        .groupBy(*key, "start", "end")
        .agg(
            F.sum("copies").alias("overlaps"),
            F.min(_overlap_sort_key(overlap_end - overlap_start, "label")).alias(
                "best"
            ),
        )
    )


def _sweep_overlaps(probes: DataFrame, spans: DataFrame, key: list[str]) -> DataFrame:
    """Find each probe's overlap count and longest overlap using a sweep-line algorithm.

    An overlapping span contains the probe's start, contains its end, or lies inside it. In the
    first two cases, the best match is the smallest label covering the longest prefix or suffix.
    """
    span_counts = spans.groupBy(key).agg(F.sum("copies").alias("spans"))
    probe_stats = materialize(
        lookup_join(_compute_sweep_bounds(probes, spans, key), span_counts, key)
        # Inclusion-exclusion: every span starts by the probe's end or ends at or after its start,
        # and overlapping spans satisfy both conditions.
        .withColumn("overlaps", col("not_apart") - col("spans")).filter(
            col("overlaps") > 0
        )
    )
    start, end, head, tail = map(col, ("start", "end", "head", "tail"))
    zero = lit(0).cast("long")

    def make_point(
        is_inside: bool, x: Column, y: Column, bound: Column, **extra: Column
    ) -> Column:
        fields = {"is_inside": lit(is_inside), "x": x, "y": y, "bound": bound, **extra}
        return struct(*[value.alias(name) for name, value in fields.items()])

    queries = array(
        make_point(False, start, start + head, col("reach"), length=head),
        make_point(False, end - tail, end, col("reach"), length=tail),
        make_point(True, end, start, end, length=zero),
    )
    points = array(
        make_point(False, start, end, start, value=_overlap_sort_key(zero, "label")),
        make_point(
            True,
            end,
            start,
            end - col("longest"),
            value=_overlap_sort_key(end - start, "label"),
        ),
    )
    probe_cols = [*key, "start", "end", "overlaps"]
    max_probe_lengths = probe_stats.groupBy(key).agg(
        F.max(end - start).alias("longest")
    )
    minima = _find_dominance_minima(
        probe_stats.select(*probe_cols, inline(array_distinct(queries))).dropna(
            subset=["length"]
        ),
        lookup_join(spans, max_probe_lengths, key).select(*key, inline(points)),
        [*key, "is_inside"],
    )
    boundary_overlap = _overlap_sort_key(col("length"), "least.label")
    candidate = when(col("is_inside"), col("least")).otherwise(boundary_overlap)
    return minima.groupBy(probe_cols).agg(F.min(candidate).alias("best"))


def _compute_sweep_bounds(
    probes: DataFrame, spans: DataFrame, key: list[str]
) -> DataFrame:
    """Compute each probe's overlap bounds with one forward and one backward sweep.

    ``head`` and ``tail`` are the lengths of the longest probe prefix and suffix covered by a single
    span, in ticks rounded down to whole seconds. ``reach`` is the latest end tick of any span that
    starts at or before the probe's end.
    """

    def explode_directions(df: DataFrame) -> DataFrame:
        endpoints = [col(name) * col("way") for name in ("start", "end")]
        mirrored = df.withColumn("way", explode(lit([1, -1])))
        return mirrored.withColumns(
            {"first": least(*endpoints), "last": greatest(*endpoints)}
        )

    span_events = explode_directions(spans).select(
        *key, "way", col("first").alias("at"), col("last").alias("until"), "copies"
    )
    probe_events = explode_directions(probes).select(
        "*", posexplode(array("first", "last")).alias("stop", "at")
    )
    scanned = scan(
        span_events.unionByName(probe_events, allowMissingColumns=True),
        [*key, "way"],
        ["at", asc_nulls_first("stop"), coalesce("until", col("end") - col("start"))],
        begun=total("copies"),
        reach=running_max("until"),
    )
    is_forward = col("way") == 1
    is_first_endpoint = col("stop") == 0
    covered_ticks = least("reach", "last") - col("first")
    floored_ticks = when(
        is_first_endpoint & (col("reach") >= col("first")),
        covered_ticks - covered_ticks % _TICKS_PER_SECOND,
    )
    return (
        scanned.filter(col("stop").isNotNull())
        .groupBy(*key, "start", "end")
        .agg(
            F.sum(when(~is_first_endpoint, col("begun"))).alias("not_apart"),
            F.max(when(is_forward, floored_ticks)).alias("head"),
            F.max(when(~is_forward, floored_ticks)).alias("tail"),
            F.max(when(is_forward, col("reach"))).alias("reach"),
        )
    )


def _find_dominance_minima(
    queries: DataFrame, points: DataFrame, key: list[str]
) -> DataFrame:
    """Return candidate minima (``least``) per query over points with x <= query.x and y >= query.y.

    As in a Fenwick tree, a query's y is rounded up and a point's y down to multiples of every power
    of two. They share a node if and only if the point's y is at least the query's, and a running
    minimum ordered by x gives the result within each node. Rounding stops at each row's ``bound``,
    beyond which no match is possible.
    """
    y, unit = col("y"), col("unit")
    powers_of_two = explode(lit([1 << bit for bit in range(_TICK_BITS)]))
    query_nodes = (
        queries.withColumn("unit", powers_of_two)
        .filter((y - 1).bitwiseAND(unit) == 0)
        .withColumn("node", (y - 1).bitwiseAND(-unit) + unit)
        .filter(col("node") <= col("bound"))
        .drop("unit", "bound")
    )
    point_nodes = (
        points.withColumn("unit", powers_of_two)
        .filter(y.bitwiseAND(unit) != 0)
        .withColumn("node", y.bitwiseAND(-unit))
        .filter(col("node") >= col("bound"))
        .drop("unit", "bound")
    )
    is_query = col("value").isNull()
    node_key = ["node", *key]
    query_bounds = query_nodes.groupBy(node_key).agg(F.max("x").alias("last_x"))
    candidates = lookup_join(point_nodes, query_bounds, node_key).filter(
        col("x") <= col("last_x")
    )
    events = candidates.drop("last_x").unionByName(
        query_nodes, allowMissingColumns=True
    )
    scanned = scan(events, node_key, ["x", is_query, "y"], least=running_min("value"))
    return scanned.filter(is_query & col("least").isNotNull())
