"""Summaries of the failure ledger: where, when and with which errors jobs fail."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    grouping_id,
    lag,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from fleetledger.functions.basic import is_true, zero_if_null
from fleetledger.functions.clock import (
    HOUR,
    MINUTE,
    timestamp_literal,
    truncate_to_month,
    period_start_time,
    period_number,
    add_seconds,
    seconds_between,
)
from fleetledger.functions.messages import signature
from fleetledger.operators import history as log
from fleetledger.operators.joins import lookup_join
from fleetledger.operators.sequences import top_per_key
from fleetledger.schemas import HISTORY_KEY, SENT

_STEP_NUMBER_COLUMN = "job_failure_step_number"


def build_failure_rollup(ledger: DataFrame, jobs: DataFrame) -> DataFrame:
    """Roll up failures from server, category and month (``level`` 3) to the fleet total (0)."""
    lost_seconds = greatest(
        seconds_between("job_start_time", "job_failure_time"), lit(0)
    )
    # Pre-aggregate by job and month, because a rollup duplicates its input once per level.
    monthly_totals = ledger.groupBy(
        "server_name",
        "job_id",
        truncate_to_month("job_failure_time").alias("failure_month"),
    ).agg(
        F.count("*").alias("ledger_rows"),
        count_if(~col(SENT)).alias("unsent_rows"),
        count_if(log.is_outcome(_STEP_NUMBER_COLUMN)).alias("job_only_rows"),
        F.sum(lost_seconds).alias("lost_seconds"),
    )
    dimensions = ["server_name", "job_category_name", "failure_month"]
    measures = ["unsent_rows", "job_only_rows", "lost_seconds"]
    return (
        monthly_totals.join(jobs.select("job_id", "job_category_name"), "job_id")
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("level"),
            count_distinct("job_id").alias("failing_jobs"),
            *[F.sum(name).alias(name) for name in ["ledger_rows", *measures]],
        )
        .select("level", *dimensions, "ledger_rows", "failing_jobs", *measures)
    )


def compute_daily_failure_trend(ledger: DataFrame) -> DataFrame:
    """Count daily failures per server, filling gaps with zero, and add a week-over-week ratio."""
    day = col("job_failure_time").cast("date").alias("day")
    daily_counts = ledger.groupBy("server_name", day).agg(
        F.count("*").alias("ledger_rows"),
        count_distinct("job_id").alias("failing_jobs"),
    )
    next_failure_day = lead("day").over(
        Window.partitionBy("server_name").orderBy("day")
    )
    has_failures = col("failure_date") == col("day")
    count_columns = ["ledger_rows", "failing_jobs"]
    all_days = (
        daily_counts.withColumn(
            "quiet_until", coalesce(date_sub(next_failure_day, 1), "day")
        )
        .withColumn("failure_date", explode(sequence("day", "quiet_until")))
        .withColumns(
            {name: when(has_failures, col(name)).otherwise(0) for name in count_columns}
        )
    )
    date_window = Window.partitionBy("server_name").orderBy("failure_date")
    return all_days.select(
        "server_name",
        "failure_date",
        *count_columns,
        F.sum("ledger_rows").over(date_window.rowsBetween(-6, 0)).alias("last_7_days"),
        zero_if_null(F.sum("ledger_rows").over(date_window.rowsBetween(-13, -7))).alias(
            "previous_7_days"
        ),
    ).withColumn("week_ratio", try_divide("last_7_days", "previous_7_days"))


def find_top_failing_steps(
    ledger: DataFrame, jobs: DataFrame, *, count: int = 5
) -> DataFrame:
    """Return each server's top failing steps, with their share of failures and latest error."""
    failure_details = struct(
        col("job_failure_time").alias("last_failure_time"),
        "job_failure_id",
        col("job_failure_step_name").alias("last_step_name"),
        col("job_step_failure_message").alias("last_message"),
    )
    step_totals = (
        ledger.filter(log.is_step(_STEP_NUMBER_COLUMN))
        .groupBy("server_name", "job_id", _STEP_NUMBER_COLUMN)
        .agg(F.count("*").alias("ledger_rows"), F.max(failure_details).alias("latest"))
        .join(jobs.select("job_id", "job_name"), "job_id")
    )
    server_totals = step_totals.groupBy("server_name").agg(
        F.sum("ledger_rows").alias("server_rows")
    )
    order_by = [desc("ledger_rows"), "job_id", _STEP_NUMBER_COLUMN]
    return (
        top_per_key(step_totals, ["server_name"], order_by, count, "rank_no")
        .join(server_totals, "server_name")
        .select(
            "server_name",
            "rank_no",
            "job_id",
            "job_name",
            _STEP_NUMBER_COLUMN,
            "ledger_rows",
            (col("ledger_rows") / col("server_rows")).alias("server_share"),
            "latest.last_failure_time",
            "latest.last_step_name",
            "latest.last_message",
        )
    )


def summarize_error_signatures(ledger: DataFrame, new_after: datetime) -> DataFrame:
    """Count step errors by signature, setting ``is_new`` if first seen after ``new_after``."""
    per_job = (
        ledger.filter(col("job_step_failure_message") != "")
        .groupBy(
            signature("job_step_failure_message").alias("signature"),
            "server_name",
            "job_id",
        )
        .agg(
            F.count("*").alias("ledger_rows"),
            F.min("job_failure_time").alias("first_seen"),
            F.max("job_failure_time").alias("last_seen"),
            F.min("job_failure_id").alias("example_failure_id"),
        )
    )
    return (
        per_job.groupBy("signature")
        .agg(
            F.sum("ledger_rows").alias("ledger_rows"),
            count_distinct("job_id").alias("job_count"),
            count_distinct("server_name").alias("server_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("example_failure_id").alias("example_failure_id"),
        )
        .withColumn("is_new", col("first_seen") > timestamp_literal(new_after))
    )


def detect_failure_bursts(
    ledger: DataFrame, *, max_gap_seconds: int = 30 * MINUTE, min_jobs: int = 2
) -> DataFrame:
    """Sessionize each server's failures into bursts that involve at least ``min_jobs`` jobs.

    A gap over ``max_gap_seconds`` starts a new burst, so failures in one period of that length
    always share a burst. Windows therefore run over periods; individual rows are only aggregated.
    """
    period_key = ["server_name", "period"]
    error_id = when(col("job_step_message_id") > 0, col("job_step_message_id"))
    failure_counts = (
        ledger.withColumn("period", period_number("job_failure_time", max_gap_seconds))
        .groupBy(*period_key, "job_id", error_id.alias("error"))
        .agg(
            F.count("*").alias("ledger_rows"),
            F.min(struct("job_failure_time", "job_failure_id", "job_id")).alias(
                "first"
            ),
            F.max("job_failure_time").alias("last_time"),
        )
    )
    period_window = Window.partitionBy("server_name").orderBy("period")
    burst_cutoff = add_seconds(lag("last_time").over(period_window), max_gap_seconds)
    burst_ids = (
        failure_counts.groupBy(period_key)
        .agg(
            F.min("first.job_failure_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        .withColumn("begins", ~is_true(col("first_time") <= burst_cutoff))
        .select(*period_key, count_if("begins").over(period_window).alias("burst"))
    )
    burst_key = ["server_name", "burst"]
    burst_failures = lookup_join(failure_counts, burst_ids, period_key)
    bursts = burst_failures.groupBy(burst_key).agg(
        F.min("first").alias("first"),
        F.max("last_time").alias("burst_end"),
        F.sum("ledger_rows").alias("ledger_rows"),
        count_distinct("job_id").alias("job_count"),
    )
    main_errors = (
        burst_failures.filter(col("error").isNotNull())
        .groupBy(*burst_key, "error")
        .agg(F.sum("ledger_rows").alias("ledger_rows"))
        .groupBy(burst_key)
        .agg(min_by("error", struct(-col("ledger_rows"), "error")).alias("main_error"))
    )
    return (
        bursts.filter(col("job_count") >= min_jobs)
        .join(main_errors, burst_key, "left")
        .select(
            "server_name",
            col("first.job_failure_time").alias("burst_start"),
            "burst_end",
            "ledger_rows",
            "job_count",
            col("first.job_id").alias("first_job_id"),
            "main_error",
        )
    )


def detect_fleet_wide_errors(
    history: DataFrame, *, baseline_days: int = 7, factor: int = 3, min_servers: int = 2
) -> DataFrame:
    """Find hours when an error's server count reached ``factor`` times its hour-of-day baseline."""
    columns = [
        *HISTORY_KEY,
        "job_id_guid",
        "sql_message_id",
        "run_date",
        "run_time",
        "run_duration",
    ]
    failed_steps = log.filter_failed(history).filter(
        log.is_step() & (col("sql_message_id") > 0)
    )
    hourly_counts = (
        log.decode_times(failed_steps.select(columns).distinct())
        .filter(col("end_time").isNotNull())
        .groupBy(
            "sql_message_id",
            period_number("end_time", HOUR).alias("hour"),
            "server_name",
            "job_id_guid",
        )
        .agg(F.count("*").alias("failed_steps"))
        .groupBy("sql_message_id", "hour")
        .agg(
            count_distinct("server_name").alias("server_count"),
            F.count("*").alias("job_count"),
            F.sum("failed_steps").alias("failed_steps"),
        )
    )
    baseline_window = (
        Window.partitionBy("sql_message_id", col("hour") % 24)
        .orderBy("hour")
        .rangeBetween(-24 * baseline_days, -24)
    )
    server_count = col("server_count")
    baseline_total = col("earlier_servers")
    return (
        hourly_counts.withColumn(
            "earlier_servers", zero_if_null(F.sum(server_count).over(baseline_window))
        )
        # Compare as integers to avoid floating-point error in the mean.
        .filter(
            (server_count >= min_servers)
            & (server_count * baseline_days >= baseline_total * factor)
        ).select(
            "sql_message_id",
            period_start_time("hour", HOUR).alias("hour_start"),
            "server_count",
            "job_count",
            "failed_steps",
            (baseline_total / baseline_days).alias("usual_servers"),
        )
    )
