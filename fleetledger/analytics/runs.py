"""Reconstruct job runs from a log without run ids, and analyze step retries and failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    greatest,
    lit,
    max_by,
    size,
    struct,
    when,
)

from fleetledger.functions.basic import is_true, int_divide
from fleetledger.functions.packed import FAILED, RETRIED, SUCCEEDED, status_label
from fleetledger.operators import history as log
from fleetledger.operators.history import has_status, is_outcome, is_step
from fleetledger.operators.incidents import get_step_only_failures
from fleetledger.operators.sequences import running_min, scan
from fleetledger.schemas import JOB_KEY

# Instance ids are unique within a server, so this also caps the number of rows per slice.
_IDS_PER_SLICE = 1 << 14


def reconstruct_runs(history: DataFrame) -> DataFrame:
    """Return one row per run with its outcome and step counts, including unfinished runs."""
    time_columns = ["run_date", "run_time", "run_duration"]
    is_failed_step = is_step() & has_status(FAILED)
    # collect_set saves a shuffle, and the set stays small because a job has few distinct steps.
    step_numbers = collect_set(when(is_step(), col("step_id")))
    runs = (
        _assign_run_ids(history, *time_columns)
        .groupBy(*JOB_KEY, "run_id")
        .agg(
            F.max("instance_id").alias("last_instance_id"),
            *[
                F.max(when(is_outcome(), col(name))).alias(name)
                for name in ["run_status", *time_columns]
            ],
            count_if(is_step()).alias("step_rows"),
            size(step_numbers).cast("long").alias("distinct_steps"),
            count_if(is_failed_step).alias("failed_steps"),
            count_if(is_step() & has_status(RETRIED)).alias("retry_rows"),
            F.min(when(is_failed_step, col("step_id"))).alias("first_failed_step"),
        )
    )
    is_finished = col("run_id").isNotNull()
    return log.decode_times(runs).select(
        "server_name",
        "last_instance_id",
        "job_id_guid",
        is_finished.alias("is_finished"),
        when(is_finished, status_label("run_status")).alias("job_status"),
        "start_time",
        "end_time",
        "step_rows",
        "distinct_steps",
        "failed_steps",
        "retry_rows",
        "first_failed_step",
    )


def compute_retry_effectiveness(history: DataFrame) -> DataFrame:
    """Compute the retry success rate and total retry time for each step that was retried."""
    is_retry = has_status(RETRIED)
    retry_seconds = when(is_retry, greatest("duration_seconds", lit(0)))
    step_runs = (
        log.decode_duration(_assign_run_ids(history, "run_duration").filter(is_step()))
        .groupBy(*JOB_KEY, "step_id", "run_id")
        .agg(
            max_by("run_status", "instance_id").alias("run_status"),
            count_if(is_retry).alias("retry_rows"),
            F.sum(retry_seconds).alias("retry_seconds"),
        )
    )
    return (
        step_runs.filter(col("retry_rows") > 0)
        .groupBy(*JOB_KEY, "step_id")
        .agg(
            count("*").alias("retried_runs"),
            count_if(has_status(SUCCEEDED)).alias("rescued_runs"),
            count_if(has_status(FAILED)).alias("exhausted_runs"),
            F.sum("retry_rows").alias("retry_rows"),
            F.sum("retry_seconds").alias("retry_seconds"),
        )
        .withColumn("rescue_rate", col("rescued_runs") / col("retried_runs"))
    )


def find_masked_step_failures(history: DataFrame) -> DataFrame:
    """Return each step-only failure with its run's outcome; ``is_masked`` if the run succeeded."""
    step_columns = ["job_failure_step_number", "job_failure_step_name"]
    step_only_failures = get_step_only_failures(log.stage_failures(history)).select(
        *JOB_KEY, "instance_id", *step_columns
    )
    outcomes = (
        history.filter(is_outcome())
        .select(*JOB_KEY, "instance_id", "run_status")
        .distinct()
    )
    timeline = step_only_failures.unionByName(outcomes, allowMissingColumns=True)
    outcome = when(col("run_status").isNotNull(), struct("instance_id", "run_status"))
    status = col("outcome.run_status")
    return (
        _with_following_min(timeline, "outcome", outcome)
        .filter(col("run_status").isNull())
        .select(
            "server_name",
            "instance_id",
            "job_id_guid",
            *step_columns,
            col("outcome.instance_id").alias("outcome_instance_id"),
            when(status.isNotNull(), status_label(status)).alias("outcome_status"),
            is_true(status == SUCCEEDED).alias("is_masked"),
        )
    )


def _assign_run_ids(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate history and add ``run_id``, the instance id of the outcome that ends the run."""
    deduplicated = (
        history.filter(is_outcome() | is_step())
        .select(*JOB_KEY, "instance_id", "step_id", "run_status", *extra_columns)
        .distinct()
    )
    outcome_id = when(is_outcome(), col("instance_id"))
    return _with_following_min(deduplicated, "run_id", outcome_id).withColumn(
        "run_id", coalesce(outcome_id, "run_id")
    )


def _with_following_min(df: DataFrame, output_column: str, value: Column) -> DataFrame:
    """Add the minimum ``value`` over the job's rows with a higher instance id."""
    descending_slice = -int_divide("instance_id", _IDS_PER_SLICE)
    return scan(
        df,
        JOB_KEY,
        [desc("instance_id")],
        slice_by=descending_slice,
        **{output_column: running_min(value)},
    )
