"""Remove boilerplate lines that appear on a significant fraction of a site's pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    get,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from fleetledger.functions.basic import as_column, zero_if_null
from fleetledger.llm.rows import (
    join_findings,
    evaluate_once,
    with_results,
    with_row_key,
)
from fleetledger.operators.joins import lookup_join

_PAGE_KEY = ["id", "tag", "site"]


def extract_host(url: Column | str) -> Column:
    """Extract a URL's lowercased host without ``www.``, or null if the URL cannot be parsed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def strip_boilerplate(
    documents_df: DataFrame,
    host: Column | str = "source",
    *,
    max_ratio: float = 0.01,
    min_pages: int = 3,
    copy_group: Column | str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add ``n_lines`` and ``n_lines_dropped``.

    A line is removed from all of a host's pages if it appears on more than ``max_ratio`` of them
    and on at least ``min_pages``, which protects small hosts. Text is split on line feeds, and
    lines are compared by a 64-bit hash after trimming whitespace. Blank lines are preserved.

    Each row counts as a page, including duplicates and rows with a null id, and a line counts once
    per page. Rows with a null host are grouped as one host. Null text stays null and has zero
    lines, and long texts are never truncated. Counting shuffles only line hashes and never
    partitions them by host alone, so large hosts do not cause skew. Empty input returns no rows.

    If ``copy_group`` is set, rows with the same host and group count as one page, both in a line's
    page count and in the host's total. This stops duplicate texts from being marked as boilerplate.
    """
    group_cols = (
        {} if copy_group is None else {"group": xxhash64(as_column(copy_group))}
    )
    page_count = count_distinct("group") if group_cols else count("*")
    pages_df = with_row_key(
        documents_df, keep, site=xxhash64(as_column(host)), **group_cols
    )
    all_lines = split("text", "\n")
    hashed_df = pages_df.select(
        *_PAGE_KEY, *group_cols, transform(all_lines, _line_hash).alias("hashes")
    )

    page_totals_df = pages_df.groupBy("site").agg(page_count.alias("n_pages"))
    frequent_lines_df = (
        hashed_df.select(
            "site", *group_cols, explode_outer(array_distinct("hashes")).alias("line")
        )
        .filter(col("line").isNotNull())
        .groupBy("site", "line")
        .agg(page_count.alias("n_containing"))
        .filter(col("n_containing") >= min_pages)
    )
    boilerplate_df = (
        lookup_join(frequent_lines_df, page_totals_df, ["site"])
        .filter(col("n_containing") / col("n_pages") > max_ratio)
        .select("site", "line")
    )
    line_positions_df = hashed_df.select(
        *_PAGE_KEY, posexplode_outer("hashes").alias("place", "line")
    )
    dropped_positions_df = (
        lookup_join(line_positions_df, boilerplate_df, ["site", "line"], "left_semi")
        .groupBy(*_PAGE_KEY)
        .agg(collect_set("place").alias("dropped"))
    )

    def rebuild_text(lines: Column) -> Column:
        retained_positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(
            transform(retained_positions, lambda pos: get(lines, pos)), "\n"
        )

    return with_results(
        join_findings(
            pages_df, dropped_positions_df, _PAGE_KEY, elements=size("dropped")
        ),
        text=when(col("dropped").isNull(), col("text")).otherwise(
            evaluate_once(all_lines, rebuild_text)
        ),
        n_lines=zero_if_null(array_size(all_lines)).cast("long"),
        n_lines_dropped=zero_if_null(array_size("dropped")).cast("long"),
    )


def _line_hash(line: Column) -> Column:
    trimmed = btrim(line, lit(" \t\r\f\v"))
    return when(trimmed != "", xxhash64(trimmed))
