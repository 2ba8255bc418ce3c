"""Maintain the failure ledger: one row per incident, logged once and alerted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from fleetledger.functions.basic import is_true
from fleetledger.operators.history import is_step
from fleetledger.operators.incidents import get_step_caused_failures
from fleetledger.operators.joins import lookup_join, disable_broadcast
from fleetledger.operators.sequences import first_per_key, assign_keys_after
from fleetledger.schemas import HISTORY_KEY, JOB_KEY, SENT


def attach_job_key(incidents: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add ``job_id``. Deleted and disabled jobs match; incidents of unknown jobs are dropped."""
    return lookup_join(
        incidents, disable_broadcast(jobs.select(*JOB_KEY, "job_id")), JOB_KEY
    )


def exclude_logged(incidents: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop incidents whose history key is already logged, so that lookback windows can overlap."""
    logged_keys = disable_broadcast(ledger.select(HISTORY_KEY).distinct())
    return lookup_join(incidents, logged_keys, HISTORY_KEY, "left_anti")


def build_ledger_rows(
    new_incidents: DataFrame, jobs: DataFrame, last_id: int
) -> DataFrame:
    """Build unsent ledger rows for incidents of known jobs, assigning ids after ``last_id``."""
    order_by = ["job_start_time", "server_name", "incident_id"]
    keyed = assign_keys_after(
        attach_job_key(new_incidents, jobs), last_id, "job_failure_id", order_by
    )
    return keyed.withColumn(SENT, lit(False))


def filter_pending(ledger: DataFrame) -> DataFrame:
    """Keep rows for which no alert has been sent."""
    return ledger.filter(~col(SENT))


def acknowledge(ledger: DataFrame, alerted: DataFrame) -> DataFrame:
    """Set the sent flag for the ``job_failure_id`` values in ``alerted``, which must be unique."""
    alerted_ids = alerted.select("job_failure_id", lit(True).alias("is_covered"))
    return (
        ledger.join(alerted_ids, "job_failure_id", "left")
        .withColumn(SENT, col(SENT) | is_true("is_covered"))
        .select(ledger.columns)
    )


def find_late_outcome_repairs(ledger: DataFrame, staged: DataFrame) -> DataFrame:
    """Return corrections for steps that were logged before their run's failed outcome arrived.

    These ledger rows have the step's start time and an empty run message. Each correction has the
    run's start time and message, plus the previous start time as ``old_start_time``.
    """
    repair_cols = ["job_start_time", "job_failure_message"]
    step_caused = get_step_caused_failures(staged).filter(
        col("job_failure_message") != ""
    )
    outcomes = first_per_key(step_caused, HISTORY_KEY, ["incident_id"])
    incomplete = ledger.filter(
        is_step("job_failure_step_number") & (col("job_failure_message") == "")
    ).select(
        "job_failure_id",
        *HISTORY_KEY,
        col("job_start_time").alias("old_start_time"),
        SENT,
    )
    return lookup_join(
        incomplete, outcomes.select(*HISTORY_KEY, *repair_cols), HISTORY_KEY
    ).select("job_failure_id", *HISTORY_KEY, "old_start_time", *repair_cols, SENT)


def apply_repairs(ledger: DataFrame, repairs: DataFrame) -> DataFrame:
    """Merge the corrections from :func:`find_late_outcome_repairs` into the ledger."""
    repair_cols = ["job_start_time", "job_failure_message"]
    updates = repairs.select("job_failure_id", struct(*repair_cols).alias("fix"))
    return (
        ledger.join(updates, "job_failure_id", "left")
        .withColumns({name: coalesce(f"fix.{name}", name) for name in repair_cols})
        .select(ledger.columns)
    )
