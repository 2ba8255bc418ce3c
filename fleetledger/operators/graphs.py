"""Graph traversals implemented as iterative joins.

Each iteration doubles the distance covered, so the iteration count is logarithmic in the longest
path. Each iteration is materialized to truncate the query plan and tolerate executor loss.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from fleetledger.functions.basic import is_true
from fleetledger.operators.joins import lookup_join
from fleetledger.scratch import materialize


def find_roots(nodes: DataFrame) -> DataFrame:
    """Add the ``root`` and ``depth`` of each ``node`` by following its nullable ``parent``.

    Every parent must exist as a node. Both columns are null if the parent chain enters a cycle.
    """
    is_root = col("parent").isNull()
    state = materialize(
        nodes.select(
            "node",
            "parent",
            coalesce("parent", "node").alias("ancestor"),
            when(is_root, 0).otherwise(1).cast("long").alias("depth"),
            is_root.alias("done"),
        )
    )
    prev_remaining = None
    # Tree depths are contiguous, so if an iteration resolves no nodes, only cycles remain.
    while (remaining := state.filter(~col("done")).count()) not in (0, prev_remaining):
        prev_remaining = remaining
        ancestors = state.select(
            col("node").alias("ancestor"),
            struct("ancestor", "depth", "done").alias("above"),
        )
        updated = lookup_join(
            state.filter(~col("done")), ancestors, ["ancestor"]
        ).select(
            "node",
            "parent",
            "above.ancestor",
            (col("depth") + col("above.depth")).alias("depth"),
            "above.done",
        )
        state = materialize(state.filter("done").unionByName(updated))
    return state.select(
        "node",
        "parent",
        when(col("done"), col("ancestor")).alias("root"),
        when(col("done"), col("depth")).alias("depth"),
    )


def traverse_chains(edges: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``is_start`` nodes and every ``node`` reachable from them via ``next``.

    ``edges`` must be acyclic, with one row per key and node. Marking nodes already known to be
    reachable as starts shortens the paths to traverse.
    """
    node_key = [*key, "node"]
    starts = edges.filter("is_start").select(node_key)
    pointers = (
        lookup_join(
            edges, starts.withColumnRenamed("node", "next"), [*key, "next"], "left_anti"
        )
        .filter(col("next").isNotNull())
        .select(*node_key, "next", col("is_start").alias("is_visited"))
    )
    visited = [starts]
    while not (pointers := materialize(pointers)).filter("is_visited").isEmpty():
        reached = (
            pointers.filter("is_visited")
            .select(*key, col("next").alias("node"))
            .distinct()
        )
        visited.append(reached)
        successors = pointers.select(
            *key, col("node").alias("next"), col("next").alias("beyond")
        )
        pointers = (
            lookup_join(pointers, successors, [*key, "next"])
            .join(reached.withColumn("is_reached", lit(True)), node_key, "left")
            .select(
                *node_key,
                col("beyond").alias("next"),
                (col("is_visited") | is_true("is_reached")).alias("is_visited"),
            )
        )
    return functools.reduce(DataFrame.unionByName, visited).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, label each ``node`` with the minimum node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star centred on its minimum node.
    """
    oriented_edges = materialize(
        edges.select(greatest("a", "b").alias("node"), least("a", "b").alias("other"))
        .filter(col("node") != col("other"))
        .distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    centres = oriented_edges.select(col("other").alias("node"), "other").distinct()
    return oriented_edges.unionByName(centres).withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(oriented_edges: DataFrame) -> bool:
    """Return whether every node either has no smaller neighbour or has degree one."""
    degrees = (
        _symmetrize_edges(oriented_edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def _large_star(oriented_edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = oriented_edges.groupBy(col("node").alias("other")).agg(
        F.min("other").alias("least")
    )
    joined = lookup_join(oriented_edges, min_neighbours, ["other"], "left")
    return joined.select("node", coalesce("least", "other").alias("other")).distinct()


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    min_neighbours = oriented_edges.groupBy("node").agg(F.min("other").alias("least"))
    source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    joined = lookup_join(oriented_edges, min_neighbours, ["node"])
    return joined.select(source.alias("node"), col("least").alias("other")).distinct()
