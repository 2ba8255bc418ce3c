"""Job reliability metrics: scorecards, outages, slow runs and overdue jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from fleetledger.functions.clock import (
    DAY,
    timestamp_literal,
    period_number,
    add_seconds,
    seconds_between,
)
from fleetledger.functions.packed import CANCELED, FAILED, SUCCEEDED, status_label
from fleetledger.operators.history import has_status, get_job_runs
from fleetledger.operators.medians import exact_median, sorted_array_median
from fleetledger.operators.sequences import (
    running_max,
    scan,
    total,
    with_trailing_values,
)
from fleetledger.schemas import JOB_KEY
from fleetledger.scratch import materialize


def build_job_scorecard(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return run counts, failure rate, median duration and latest status for each live job."""
    successful_seconds = when(has_status(SUCCEEDED), col("duration_seconds")).alias(
        "seconds"
    )
    run_counts = materialize(
        get_job_runs(history)
        .groupBy(*JOB_KEY, "run_status", successful_seconds)
        .agg(
            count("*").alias("n"),
            F.max(struct("end_time", "instance_id")).alias("latest"),
        )
    )

    def count_runs_with_status(status: int) -> Column:
        return F.sum(when(has_status(status), col("n")))

    totals = run_counts.groupBy(JOB_KEY).agg(
        F.sum("n").alias("run_count"),
        count_runs_with_status(FAILED).alias("failed_runs"),
        count_runs_with_status(SUCCEEDED).alias("successful_runs"),
        count_runs_with_status(CANCELED).alias("canceled_runs"),
        status_label(max_by("run_status", "latest")).alias("last_status"),
        F.max(when(has_status(SUCCEEDED), col("latest.end_time"))).alias(
            "last_success_time"
        ),
    )
    medians = exact_median(run_counts, JOB_KEY, "seconds", "median_seconds")
    count_columns = ["run_count", "failed_runs", "successful_runs", "canceled_runs"]
    completed_runs = col("failed_runs") + col("successful_runs")
    return (
        _select_live_jobs(snapshot)
        .join(totals, JOB_KEY, "left")
        .join(medians, JOB_KEY, "left")
        .fillna(0, count_columns)
        .select(
            *JOB_KEY,
            "job_name",
            *count_columns,
            try_divide("failed_runs", completed_runs).alias("failure_rate"),
            "median_seconds",
            "last_status",
            "last_success_time",
        )
    )


def assign_streak_ids(runs: DataFrame, order_by: list[str]) -> DataFrame:
    """Add a ``streak`` id grouping a job's consecutive failures with the success that ends them."""
    return scan(
        runs, JOB_KEY, order_by, streak=total(has_status(SUCCEEDED).cast("int"))
    )


def find_outage_episodes(history: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failed runs, with the time to recovery."""
    order_by = ["end_time", "instance_id"]
    runs = get_job_runs(history, FAILED, SUCCEEDED).select(
        *JOB_KEY, *order_by, "run_status"
    )
    streaks = (
        assign_streak_ids(runs, order_by)
        .groupBy(*JOB_KEY, "streak")
        .agg(
            F.min(struct(*order_by)).alias("first"),
            F.max(when(has_status(FAILED), col("end_time"))).alias("last_failure_time"),
            count_if(has_status(FAILED)).alias("failed_runs"),
            F.max(when(has_status(SUCCEEDED), col("end_time"))).alias("recovered_time"),
        )
    )
    return streaks.filter(col("failed_runs") > 0).select(
        "server_name",
        col("first.instance_id").alias("first_instance_id"),
        "job_id_guid",
        col("first.end_time").alias("first_failure_time"),
        "last_failure_time",
        "failed_runs",
        "recovered_time",
        seconds_between("first.end_time", "recovered_time").alias("recovery_seconds"),
    )


def find_slow_runs(
    history: DataFrame,
    *,
    baseline_runs: int = 20,
    min_baseline_runs: int = 5,
    factor: int = 3,
    min_seconds: int = 60,
) -> DataFrame:
    """Find successful runs that took over ``factor`` times the job's trailing median duration."""
    order_by = ["start_time", "instance_id"]
    duration = col("duration_seconds")
    runs = (
        get_job_runs(history, SUCCEEDED)
        .filter(duration >= 0)
        .select(*JOB_KEY, *order_by, duration)
    )
    return (
        with_trailing_values(
            runs, JOB_KEY, order_by, "duration_seconds", baseline_runs, "baseline"
        )
        .withColumn("baseline_runs", size("baseline"))
        .filter((duration >= min_seconds) & (col("baseline_runs") >= min_baseline_runs))
        .withColumn("baseline_seconds", sorted_array_median(sort_array("baseline")))
        .filter(duration > factor * col("baseline_seconds"))
        .select(
            "server_name",
            "instance_id",
            "job_id_guid",
            "start_time",
            "duration_seconds",
            "baseline_runs",
            "baseline_seconds",
        )
    )


def find_overdue_jobs(
    history: DataFrame,
    snapshot: DataFrame,
    as_of: datetime,
    *,
    factor: int = 3,
    min_starts: int = 3,
) -> DataFrame:
    """Find enabled jobs that never ran or last started over ``factor`` median run intervals ago."""
    past_runs = get_job_runs(history).filter(
        col("start_time") <= timestamp_literal(as_of)
    )
    starts = scan(
        past_runs.select(*JOB_KEY, "start_time").distinct(),
        JOB_KEY,
        ["start_time"],
        slice_by=period_number("start_time", DAY),
        previous_start=running_max("start_time"),
    )
    gap = seconds_between("previous_start", "start_time").alias("gap")
    gap_counts = materialize(
        starts.groupBy(*JOB_KEY, gap).agg(
            count("*").alias("n"), F.max("start_time").alias("last")
        )
    )
    activity = gap_counts.groupBy(JOB_KEY).agg(
        F.sum("n").alias("starts"), F.max("last").alias("last_start_time")
    )
    is_overdue = (col("starts") >= min_starts) & (
        col("silent_seconds") > factor * col("usual_gap_seconds")
    )
    return (
        _select_live_jobs(snapshot.filter("enabled"))
        .join(activity, JOB_KEY, "left")
        .join(
            exact_median(gap_counts, JOB_KEY, "gap", "usual_gap_seconds"),
            JOB_KEY,
            "left",
        )
        .withColumn(
            "silent_seconds",
            seconds_between("last_start_time", timestamp_literal(as_of)),
        )
        .withColumn(
            "verdict", when(isnull("starts"), "never_ran").when(is_overdue, "overdue")
        )
        .filter(col("verdict").isNotNull())
        .select(
            *JOB_KEY,
            "job_name",
            "verdict",
            "last_start_time",
            "silent_seconds",
            "usual_gap_seconds",
        )
    )


def compute_failure_rate_around_edits(
    history: DataFrame, snapshots: DataFrame, *, days: int = 7
) -> DataFrame:
    """Compute each job's failure rate in the ``days`` before and after each edit in the snapshots.

    To avoid a range join between runs and edits, running totals are evaluated at each edit's three
    window boundaries. The count for a window is the difference between its boundary totals.
    """
    edits = (
        snapshots.filter(col("date_modified") > col("date_created"))
        .select(*JOB_KEY, "date_modified")
        .distinct()
    )
    boundaries = edits.withColumn("side", explode(lit([-1, 0, 1]))).withColumn(
        "at", add_seconds("date_modified", col("side") * days * DAY)
    )
    run_counts = (
        get_job_runs(history, FAILED, SUCCEEDED)
        .groupBy(*JOB_KEY, col("start_time").alias("at"))
        .agg(
            count("*").alias("new_runs"),
            count_if(has_status(FAILED)).alias("new_failed"),
        )
    )
    is_run = col("side").isNull()
    boundary_totals = scan(
        boundaries.unionByName(run_counts, allowMissingColumns=True),
        JOB_KEY,
        ["at", is_run],
        slice_by=period_number("at", DAY),
        runs=total("new_runs"),
        failed=total("new_failed"),
    ).filter(~is_run)

    def count_between(measure: str, start: int, end: int) -> Column:
        side = col("side")
        return F.sum(when(side == end, col(measure)).when(side == start, -col(measure)))

    return (
        boundary_totals.groupBy(*JOB_KEY, "date_modified")
        .agg(
            count_between("runs", -1, 0).alias("runs_before"),
            count_between("failed", -1, 0).alias("failed_before"),
            count_between("runs", 0, 1).alias("runs_after"),
            count_between("failed", 0, 1).alias("failed_after"),
        )
        .filter((col("runs_before") > 0) & (col("runs_after") > 0))
        .withColumn("rate_before", col("failed_before") / col("runs_before"))
        .withColumn("rate_after", col("failed_after") / col("runs_after"))
    )


def _select_live_jobs(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(*JOB_KEY, "job_name").distinct()
