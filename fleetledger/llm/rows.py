"""Helpers for joining operator results back to their source document rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    transform,
)

from fleetledger.operators.joins import lookup_join
from fleetledger.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_ROW, _BYTES_PER_ELEMENT = 128, 8


def get_passthrough_columns(
    keep: Sequence[str], result_columns: Iterable[str]
) -> list[str]:
    """Return the distinct ``keep`` columns whose names do not collide with a result column."""
    reserved_names = {name.lower() for name in result_columns}
    return [name for name in dict.fromkeys(keep) if name.lower() not in reserved_names]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if used in an array lambda."""
    return transform(array(value), func)[0]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_findings(
    documents: DataFrame,
    findings: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    elements: Column | None = None,
) -> DataFrame:
    """Join a narrow findings table, with one row per join key, to full-text document rows.

    The findings are materialised first to estimate their size; ``elements`` is the number of array
    elements per row. Up to :data:`MAX_BROADCAST_BYTES`, they are broadcast to avoid shuffling the
    texts. Above that, both sides are shuffled and Spark splits skewed keys.
    """
    materialized = materialize(findings)
    row_bytes = _BYTES_PER_ROW + _BYTES_PER_ELEMENT * (
        lit(0) if elements is None else elements
    )
    if (materialized.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return documents.join(broadcast(materialized), list(join_keys), how)
    return lookup_join(documents, materialized, join_keys, how)


def with_row_key(
    documents: DataFrame, keep: Sequence[str], **columns: Column
) -> DataFrame:
    """Select ``id``, ``tag``, ``text``, a ``kept`` struct of the ``keep`` columns, and ``columns``.

    ``id`` and ``tag`` form a non-null row key that distinguishes rows unless both ``doc_id`` and
    text match. A null ``doc_id`` sorts last.
    """
    return documents.select(
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("id"),
        F.hash("text").alias("tag"),
        "text",
        struct(*keep).alias("kept"),
        *[value.alias(name) for name, value in columns.items()],
    )


def with_results(keyed_df: DataFrame, **results: Column) -> DataFrame:
    """Unpack the passthrough columns from :func:`with_row_key` and append ``results``."""
    passthrough_columns = get_passthrough_columns(
        keyed_df.schema["kept"].dataType.names, results
    )
    return keyed_df.select(
        *[col("kept")[name].alias(name) for name in passthrough_columns],
        *[value.alias(name) for name, value in results.items()],
    )
