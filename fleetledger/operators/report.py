"""Build the numbered report of all logged failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from fleetledger.operators.joins import lookup_join
from fleetledger.operators.sequences import number_rows
from fleetledger.schemas import SENT

JOB_ATTRIBUTES = ["job_name", "job_category_name", "is_enabled", "is_deleted"]
REPORT_COLUMNS = [
    "server_name",
    *JOB_ATTRIBUTES,
    "job_failure_step_number",
    "job_failure_step_name",
    "job_start_time",
    "job_failure_time",
    "job_failure_message",
    "job_step_failure_message",
    "retries_attempted",
    SENT,
]


def join_failure_details(ledger: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add each job's current name, category and flags to its ledger rows."""
    return lookup_join(ledger, jobs.select("job_id", *JOB_ATTRIBUTES), ["job_id"])


def number_failures(details: DataFrame) -> DataFrame:
    """Add a fleet-wide ``row_no``, ordered by job start time descending."""
    newest_first = [
        desc("job_start_time"),
        desc("job_failure_time"),
        desc("job_failure_id"),
    ]
    return number_rows(details, newest_first, "row_no")


def build_failure_report(
    ledger: DataFrame, jobs: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build the failure report, appending any ``extra_columns`` from the ledger."""
    output_cols = [*REPORT_COLUMNS, *extra_columns]
    details = join_failure_details(ledger, jobs).select("job_failure_id", *output_cols)
    return number_failures(details).select("row_no", *output_cols)
