"""Correlate failed outcomes with failed steps to identify which job failed, at which step, and why.

There is no run id, so a step matches an outcome if both belong to the same job and end in the same
second. This produces three kinds of incident:

* ``step_caused``: a failed outcome, attributed to the highest-numbered matching failed step;
* ``job_only``: a failed outcome without a failed step, such as a job that could not start;
* ``step_only``: a failed step without a failed outcome, such as when the job continued after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    isnull,
    lit,
    struct,
    when,
)

from fleetledger.operators.history import is_outcome, is_step
from fleetledger.operators.joins import lookup_join, disable_broadcast
from fleetledger.operators.sequences import first_per_key
from fleetledger.schemas import JOB_KEY

STEP_CAUSED = "step_caused"
JOB_ONLY = "job_only"
STEP_ONLY = "step_only"
FAILURE_KINDS = (STEP_CAUSED, JOB_ONLY, STEP_ONLY)

# Including the failure time in the shuffle key avoids skew from high-volume jobs.
CORRELATION_KEY = [*JOB_KEY, "job_failure_time"]

# Default values for the ledger's step columns when an incident has no failed step.
NO_STEP_DEFAULTS = {
    "job_failure_step_number": 0,
    "job_failure_step_name": "",
    "job_step_failure_message": "",
    "job_step_severity": -1,
    "job_step_message_id": -1,
    "retries_attempted": 0,
}

INCIDENT_DETAILS = [
    "job_id_guid",
    "instance_id",
    "job_start_time",
    "job_failure_time",
    "job_failure_step_number",
    "job_failure_step_name",
    "job_failure_message",
    "job_step_failure_message",
    "job_step_severity",
    "job_step_message_id",
    "retries_attempted",
    "failure_kind",
]
INCIDENT_COLUMNS = ["server_name", "incident_id", *INCIDENT_DETAILS]


def split_outcomes_steps(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged failures into outcome rows and step rows."""
    step_col = "job_failure_step_number"
    return staged.filter(is_outcome(step_col)), staged.filter(is_step(step_col))


def get_last_failed_step(staged: DataFrame) -> DataFrame:
    """Return the highest failed step per job and failure time, breaking ties by latest instance."""
    _, steps = split_outcomes_steps(staged)
    order_by = [desc("job_failure_step_number"), desc("instance_id")]
    return first_per_key(steps, CORRELATION_KEY, order_by)


def classify_failures(staged: DataFrame) -> DataFrame:
    """Return one incident per failed outcome and one per group of failed steps with no outcome.

    Aggregates the highest step per job and failure time, then joins it back to the individual rows.
    Both sides reuse one shuffle, so history is scanned once and no group is collected into a list.
    """
    step_col = "job_failure_step_number"
    is_outcome_row = is_outcome(step_col)
    deduped = staged.distinct()
    step_details = struct(
        step_col,
        "instance_id",
        col("step_name").alias("job_failure_step_name"),
        col("failure_message").alias("job_step_failure_message"),
        "job_step_severity",
        col("sql_message_id").alias("job_step_message_id"),
        "retries_attempted",
    )
    groups = deduped.groupBy(CORRELATION_KEY).agg(
        F.max(when(is_step(step_col), step_details)).alias("top"),
        count_if(is_outcome_row).alias("outcomes"),
    )
    candidates = deduped.select(
        *CORRELATION_KEY,
        "job_start_time",
        col("instance_id").alias("incident_id"),
        is_outcome_row.alias("is_outcome"),
        when(is_outcome_row, col("failure_message"))
        .otherwise("")
        .alias("job_failure_message"),
    )
    is_step_only = (col("outcomes") == 0) & (
        col("incident_id") == col("top.instance_id")
    )
    kind = (
        when(is_step_only, STEP_ONLY)
        .when(isnull("top"), JOB_ONLY)
        .otherwise(STEP_CAUSED)
    )
    return (
        lookup_join(candidates, disable_broadcast(groups), CORRELATION_KEY)
        .filter(col("is_outcome") | is_step_only)
        .withColumns(
            {
                "failure_kind": kind,
                "instance_id": coalesce("top.instance_id", "incident_id"),
                **{
                    name: coalesce(f"top.{name}", lit(default))
                    for name, default in NO_STEP_DEFAULTS.items()
                },
            }
        )
        .select(INCIDENT_COLUMNS)
    )


def get_step_caused_failures(staged: DataFrame) -> DataFrame:
    """Return failed outcomes matched to a step that failed in the same second."""
    return classify_failures(staged).filter(is_kind(STEP_CAUSED))


def get_job_only_failures(staged: DataFrame) -> DataFrame:
    """Return failed outcomes with no matching failed step."""
    return classify_failures(staged).filter(is_kind(JOB_ONLY))


def get_step_only_failures(staged: DataFrame) -> DataFrame:
    """Return failed steps with no matching failed outcome."""
    return classify_failures(staged).filter(is_kind(STEP_ONLY))


def is_kind(kind: str) -> Column:
    """Return a predicate matching incidents of the given kind."""
    return col("failure_kind") == kind
