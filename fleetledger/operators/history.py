"""Decode scheduler run history and stage recent failures.

History has one *outcome* row (step 0) per run and one row per attempt of each step. Rows can be
delivered more than once, and there is no run id.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from fleetledger.functions import packed
from fleetledger.functions.basic import all_not_null, zero_if_null
from fleetledger.functions.clock import timestamp_literal, add_seconds
from fleetledger.operators.copies import deduplicate
from fleetledger.operators.joins import lookup_join, disable_broadcast
from fleetledger.schemas import HISTORY_KEY, JOB_KEY
from fleetledger.scratch import materialize

DEFAULT_LOOKBACK_MINUTES = 1440
_MAX_LISTED_DATES = 1000

# Columns that must be non-null for a failed row to be loaded into the ledger.
REQUIRED_COLUMNS = ("step_name", "sql_severity", "sql_message_id", "retries_attempted")


def is_outcome(step_col: str = "step_id") -> Column:
    """Return a predicate matching run-level outcome rows."""
    return col(step_col) == 0


def is_step(step_col: str = "step_id") -> Column:
    """Return a predicate matching step attempt rows."""
    return col(step_col) > 0


def has_status(*statuses: int) -> Column:
    """Return a predicate matching any of the given status codes."""
    return col("run_status").isin(*statuses)


def decode_start_time(history: DataFrame) -> DataFrame:
    """Add ``start_time``, which is null if the packed date or time is invalid."""
    return history.withColumn(
        "start_time", packed.unpack_timestamp("run_date", "run_time")
    )


def decode_duration(history: DataFrame) -> DataFrame:
    """Add ``duration_seconds``."""
    return history.withColumn("duration_seconds", packed.unpack_seconds("run_duration"))


def derive_end_time(decoded: DataFrame) -> DataFrame:
    """Add ``end_time``, treating a null duration as zero."""
    return decoded.withColumn(
        "end_time", add_seconds("start_time", zero_if_null("duration_seconds"))
    )


def decode_times(history: DataFrame) -> DataFrame:
    """Add ``start_time``, ``duration_seconds`` and ``end_time``."""
    return derive_end_time(decode_duration(decode_start_time(history)))


def label_status(history: DataFrame) -> DataFrame:
    """Add ``job_status``, the human-readable label for the status code."""
    return history.withColumn("job_status", packed.status_label("run_status"))


def decode_history(history: DataFrame) -> DataFrame:
    """Deduplicate history, decode times and status, and drop the free-text columns."""
    code_cols = ["job_id_guid", "step_id", "run_status"]
    deduped = history.select(
        *HISTORY_KEY, *code_cols, "run_date", "run_time", "run_duration"
    ).distinct()
    return label_status(decode_times(deduped)).select(
        *HISTORY_KEY,
        *code_cols,
        "job_status",
        "start_time",
        "duration_seconds",
        "end_time",
        (is_outcome() & col("start_time").isNotNull()).alias("is_run"),
    )


def deduplicate_and_partition_by_date(history: DataFrame) -> DataFrame:
    """Drop exact duplicates and range-partition the rows so that each task handles few dates."""
    return deduplicate(history, ["run_date", *HISTORY_KEY], in_ranges=True)


def get_job_runs(history: DataFrame, *statuses: int) -> DataFrame:
    """Return decoded outcome rows with a valid start time, optionally filtered by status."""
    outcomes = history.filter(
        is_outcome() & has_status(*statuses) if statuses else is_outcome()
    )
    return decode_history(outcomes).filter("is_run").drop("step_id", "is_run")


def filter_failed(history: DataFrame) -> DataFrame:
    """Keep failed rows. Retries and cancellations are not failures."""
    return history.filter(has_status(packed.FAILED))


def filter_lookback(
    decoded: DataFrame, as_of: datetime, minutes: int = DEFAULT_LOOKBACK_MINUTES
) -> DataFrame:
    """Keep rows that started after ``as_of`` minus ``minutes``, with no upper bound."""
    cutoff = as_of - timedelta(minutes=minutes)
    # The run_date predicate is redundant, but enables partition pruning and row group skipping.
    is_recent = col("run_date") >= packed.pack_date(cutoff)
    return decoded.filter(is_recent & (col("start_time") > timestamp_literal(cutoff)))


def stage_failures(
    history: DataFrame, as_of: datetime | None = None, minutes: int | None = None
) -> DataFrame:
    """Map valid failed rows to ledger column names, applying a lookback if ``minutes`` is given.

    Redelivered rows are not deduplicated here, so staging needs no shuffle and works on streams.
    """
    failed = decode_times(filter_failed(history))
    if minutes is not None:
        failed = filter_lookback(failed, as_of, minutes)
    return failed.filter(all_not_null("start_time", *REQUIRED_COLUMNS)).select(
        *JOB_KEY,
        col("start_time").alias("job_start_time"),
        col("end_time").alias("job_failure_time"),
        coalesce("message", lit("")).alias("failure_message"),
        "instance_id",
        col("step_id").alias("job_failure_step_number"),
        col("sql_severity").alias("job_step_severity"),
        "retries_attempted",
        "step_name",
        "sql_message_id",
    )


def get_rejected_failures(
    history: DataFrame,
    known_jobs: DataFrame,
    as_of: datetime | None = None,
    minutes: int | None = None,
    quarantined: DataFrame | None = None,
) -> DataFrame:
    """Return failed rows that cannot be loaded into the ledger, with all columns and a ``reason``.

    A lookback excludes only rows known to be older than the cutoff, since a row with an invalid
    date might be recent. Invalid dates are collected first, reading only key and date columns, so
    that the full scan can prune all other old dates. Rows already ``quarantined`` are excluded.
    """

    def exclude_quarantined(df: DataFrame) -> DataFrame:
        return (
            df
            if quarantined is None
            else df.join(quarantined, HISTORY_KEY, "left_anti")
        )

    failed = decode_start_time(filter_failed(history))
    if minutes is not None:
        cutoff = as_of - timedelta(minutes=minutes)
        has_invalid_date = packed.unpack_date("run_date").isNull()
        invalid_date_filter = build_run_date_filter(
            exclude_quarantined(failed.filter(has_invalid_date)),
            otherwise=has_invalid_date,
        )
        failed = failed.filter(
            (col("run_date") >= packed.pack_date(cutoff)) | invalid_date_filter
        ).filter(coalesce(col("start_time") > timestamp_literal(cutoff), lit(True)))
    known_keys = known_jobs.select(JOB_KEY).distinct().withColumn("is_known", lit(True))
    reason = (
        when(col("start_time").isNull(), "bad_time")
        .when(~all_not_null(*REQUIRED_COLUMNS), "null_required")
        .when(col("is_known").isNull(), "unknown_job")
    )
    return exclude_quarantined(
        lookup_join(failed, disable_broadcast(known_keys), JOB_KEY, "left")
        .select(*history.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
        .distinct()
    )


def build_run_date_filter(df: DataFrame, otherwise: Column | bool = True) -> Column:
    """Build a pushdown predicate on ``run_date`` that matches every row in ``df``.

    If there are too many dates to list, fall back to ``otherwise``, which must also match them all.
    """
    dates = [
        date for (date,) in df.select("run_date").distinct().take(_MAX_LISTED_DATES + 1)
    ]
    if len(dates) > _MAX_LISTED_DATES:
        return lit(otherwise)
    non_null_dates = [date for date in dates if date is not None]
    date_filter = col("run_date").isin(non_null_dates) if non_null_dates else lit(False)
    return date_filter | col("run_date").isNull() if None in dates else date_filter


def filter_keys_by_instance_range(stored: DataFrame, recent: DataFrame) -> DataFrame:
    """Return the keys in ``stored`` that fall within each server's range of recent instance ids.

    Instance ids increase over time, so few keys match. The ranges (one row per server) are
    materialized first, so Spark knows their size and can filter the large table without a shuffle.
    """
    id_ranges = recent.groupBy("server_name").agg(
        F.min("instance_id").alias("first_id"), F.max("instance_id").alias("last_id")
    )
    return (
        lookup_join(stored.select(HISTORY_KEY), materialize(id_ranges), ["server_name"])
        .filter(col("instance_id").between(col("first_id"), col("last_id")))
        .select(HISTORY_KEY)
    )
