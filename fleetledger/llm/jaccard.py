"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

For the document-shingle incidence matrix ``A``, ``A @ A.T`` holds all pairwise overlaps. Most fall
below the similarity threshold ``t`` and are pruned by prefix filtering: a document with ``n``
shingles needs an overlap of ``t * n``, so the rarest shingle it shares with a match cannot be among
its ``t * n - 1`` most frequent. Documents connected by prefix shingles form a candidate *family*.
Matches never cross families, so only each family's diagonal submatrix is computed.

Large families are split into row blocks, and each block pair is a *tile* processed by one task. A
row is sent only to tiles whose other block contains one of its prefix shingles, so the cost of a
long revision chain is bounded by its candidates. Tiles return link counts and a spanning forest
instead of all matching pairs. Identical shingle sets are deduplicated and weighted by their count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from fleetledger.functions.basic import zero_if_null
from fleetledger.llm import shingle_order, tasks
from fleetledger.llm.incidence import IncidenceMatrix, label_connected_components
from fleetledger.llm.rows import join_findings, get_shuffle_partitions
from fleetledger.operators.graphs import connected_components
from fleetledger.operators.joins import lookup_join
from fleetledger.scratch import materialize

_MIN_BLOCK_ROWS = 128
_MAX_BLOCK_ROWS = 1000
_MAX_BLOCK_SHINGLES = 500_000
_SHINGLE_SET_KEY = ["n_shingles", "set_hash"]


def find_jaccard_components(
    documents: DataFrame, *, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Two rows are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``min_percent``. Shingles are compared by 64-bit hash. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and ``n_links`` counts the other directly linked rows.

    Texts shorter than ``width`` words form one shingle. Null texts and texts without words have no
    shingles or links, and long texts are not truncated. Duplicate rows are linked, but a shared
    ``doc_id`` alone does not create a link. ``component_id`` is null only if all ids in the
    component are null. Other columns are ignored, and empty input returns no rows.
    """
    return _compute_components(documents, width, min_percent).select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, keep: Sequence[str], *, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the ``keep`` columns of one row per component of :func:`find_jaccard_components`.

    The row with the smallest ``doc_id`` is retained. Ties are broken by a hash of the text, then by
    the ``keep`` values. Rows without words are singleton components, so all are retained.
    """
    duplicate_flags = (
        _compute_components(documents, width, min_percent)
        .filter(col("n_links") > 0)
        .groupBy("row", (col("row") == col("first.row")).alias("is_first"))
        .agg(count("*").alias("repeats"))
        .filter(~col("is_first") | (col("repeats") > 1))
    )
    keyed_rows = documents.select(_row_hash(), struct(*keep).alias("kept"))
    flagged_rows = join_findings(keyed_rows, duplicate_flags, ["row"])
    canonical_rows = (
        flagged_rows.filter("is_first").groupBy("row").agg(F.min("kept").alias("kept"))
    )
    unflagged_rows = flagged_rows.filter(col("is_first").isNull()).select(
        canonical_rows.columns
    )
    return unflagged_rows.union(canonical_rows).select("kept.*")


def with_copy_group(
    documents: DataFrame, *, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Add ``copy_group``, a non-null hash identifying each row's near-duplicate component.

    These are the same groups that :func:`drop_near_duplicates` reduces to one row each.
    """
    duplicate_to_canonical = (
        _compute_components(documents, width, min_percent)
        .filter(col("row") != col("first.row"))
        .select("row", col("first.row").alias("first"))
        .distinct()
    )
    columns = documents.drop("copy_group").columns
    keyed_rows = documents.select(_row_hash(), struct(*columns).alias("kept"))
    return join_findings(keyed_rows, duplicate_to_canonical, ["row"]).select(
        "kept.*", coalesce("first", "row").alias("copy_group")
    )


def _row_hash() -> Column:
    return xxhash64("doc_id", "text").alias("row")


def _compute_components(
    documents: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Compute each row's shingle and link counts, and its component's canonical row (``first``)."""
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError("width must be positive, and min_percent from 1 to 100")
    texts = documents.select(_row_hash(), "doc_id", "text")
    profiles = materialize(shingle_order.compute_shingle_profiles(texts, width))
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "row")
    shingle_sets = materialize(
        profiles.filter(col("n_shingles") > 0)
        .groupBy(_SHINGLE_SET_KEY)
        .agg(
            F.min("row").alias("row"),
            count("*").alias("copies"),
            F.min(sort_key).alias("first"),
        )
    )
    prefix_ranks = _select_prefix_ranks(
        shingle_order.count_shared_shingles_by_rank(texts, profiles, width),
        shingle_sets,
        min_percent,
    )
    assignments = _assign_comparison_blocks(
        _group_candidate_families(prefix_ranks).join(shingle_sets, "row"), prefix_ranks
    )
    links = materialize(_multiply(_tiles(texts, assignments), width, min_percent))

    components = connected_components(
        links.select(col("row").alias("a"), col("root").alias("b"))
    )
    linked_rows = (
        links.groupBy("row")
        .agg(F.sum("links").alias("links"))
        .join(components.withColumnRenamed("node", "row"), "row")
    )
    shingle_sets = shingle_sets.join(linked_rows, "row", "left").withColumn(
        "component", coalesce("component", "row")
    )
    canonical_rows = shingle_sets.groupBy("component").agg(
        F.min("first").alias("first")
    )
    set_results = lookup_join(
        shingle_sets.drop("first"), canonical_rows, ["component"]
    ).select(
        *_SHINGLE_SET_KEY,
        "first",
        (zero_if_null("links") + col("copies") - 1).alias("n_links"),
    )
    return lookup_join(profiles, set_results, _SHINGLE_SET_KEY, "left").withColumns(
        {"first": coalesce("first", sort_key), "n_links": zero_if_null("n_links")}
    )


def _select_prefix_ranks(
    rank_counts: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the (``row``, ``rank``) pairs that pass the prefix filter."""
    most_frequent_first = Window.partitionBy("row").orderBy(
        desc("holders"), desc("leader")
    )
    return materialize(
        rank_counts.join(shingle_sets.select("row", "n_shingles"), "row")
        .groupBy("row", "n_shingles", "holders", "leader")
        .agg(F.sum("n").alias("n"))
        .withColumn("remaining", F.sum("n").over(most_frequent_first))
        .filter(100 * col("remaining") >= min_percent * col("n_shingles"))
        .select("row", xxhash64("holders", "leader").alias("rank"))
    )


def _group_candidate_families(prefix_ranks: DataFrame) -> DataFrame:
    """Assign a ``family`` to each ``row`` that shares a prefix rank with another row."""
    min_row_by_rank = prefix_ranks.groupBy("rank").agg(F.min("row").alias("b"))
    edges = lookup_join(
        prefix_ranks.withColumnRenamed("row", "a"), min_row_by_rank, ["rank"]
    )
    return connected_components(edges).toDF("row", "family")


def _assign_comparison_blocks(members: DataFrame, prefix_ranks: DataFrame) -> DataFrame:
    """Assign each family member a ``block`` and list its candidate blocks in ``facing``."""
    num_partitions = get_shuffle_partitions(members)
    # Use enough blocks for each to fit in memory, and more if tasks would otherwise be idle.
    blocks_for_memory = greatest(
        count("*") / _MAX_BLOCK_ROWS, F.sum("n_shingles") / _MAX_BLOCK_SHINGLES
    )
    blocks_for_parallelism = least(
        count("*") / _MIN_BLOCK_ROWS, lit(math.sqrt(2 * num_partitions))
    )
    block_counts = members.groupBy("family").agg(
        ceil(greatest(blocks_for_memory, blocks_for_parallelism)).alias("blocks")
    )
    member_cols = ["row", "family", "copies"]
    block_ranks = materialize(
        lookup_join(members.select(member_cols), block_counts, ["family"])
        .join(prefix_ranks, "row")
        .select(*member_cols, pmod("row", "blocks").alias("block"), "rank")
    )
    blocks_by_rank = block_ranks.groupBy("rank").agg(
        sort_array(collect_set("block")).alias("holding")
    )
    return (
        lookup_join(block_ranks, blocks_by_rank, ["rank"])
        .groupBy(*member_cols, "block")
        .agg(array_distinct(flatten(collect_set("holding"))).alias("facing"))
    )


def _tiles(texts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Replicate each member's text to its assigned tiles and repartition by task."""
    num_partitions = get_shuffle_partitions(texts)
    min_block = least("block", "facing")
    max_block = greatest("block", "facing")
    return (
        join_findings(
            texts.select("row", "text"), assignments, ["row"], "inner", size("facing")
        )
        .dropDuplicates(["row"])
        .withColumn("facing", explode("facing"))
        .withColumn("tile", shiftright(max_block * (max_block + 1), 1) + min_block)
        .withColumn(
            "task", pmod(F.hash("family") + col("tile"), num_partitions).cast("int")
        )
        .repartitionById(num_partitions, "task")
    )


def _multiply(tiles: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Compute the ``links`` count and component ``root`` of each linked ``row``, per tile."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("row", "ascending")])
        row_hashes, copy_counts, block, paired_block = (
            tile[name].to_numpy() for name in ("row", "copies", "block", "facing")
        )
        matrix = IncidenceMatrix.of(tasks.get_texts(tile), width)
        right_start = np.count_nonzero(block < paired_block)
        left = matrix.rows(0, np.count_nonzero(block <= paired_block))
        right = matrix.rows(right_start, len(tile))

        overlap = left.overlaps(right)
        size_sums = left.sizes[:, None] + right.sizes
        src, dst = np.nonzero((100 + min_percent) * overlap >= min_percent * size_sums)
        dst += right_start
        src, dst = src[src < dst], dst[src < dst]

        link_counts = np.bincount(src, copy_counts[dst], len(tile))
        link_counts += np.bincount(dst, copy_counts[src], len(tile))
        roots = row_hashes[label_connected_components(len(tile), src, dst)]
        result = pa.table(
            {"row": row_hashes, "root": roots, "links": link_counts.astype(np.int64)}
        )
        return result.filter(link_counts > 0)

    tasks.prepare_workers(tiles.sparkSession)
    return tiles.groupBy("task", "family", "tile").applyInArrow(
        multiply_tile, "row long, root long, links long"
    )
