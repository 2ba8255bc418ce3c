"""Standalone jobs for each stage of the monitor and the restore planner.

Use these to inspect intermediate results when a failure is missing from the ledger or a command
looks wrong. Stages upstream of the ledger process all retained history, except those that
specifically apply the lookback window.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetledger.monitor import Monitor
from fleetledger.operators import (
    alerts,
    catalog,
    history,
    incidents,
    ledger,
    report,
    restore,
)
from fleetledger.operators.alerts import AlertPolicy
from fleetledger.operators.history import DEFAULT_LOOKBACK_MINUTES
from fleetledger.operators.sequences import last_key
from fleetledger.plans.defaults import ALERT_POLICY, AS_OF
from fleetledger.schemas import HISTORY_KEY
from fleetledger.scratch import new_scratch_path
from fleetledger.sources.tables import FleetTables


def read_job_catalog(
    spark: SparkSession, data_dir: str, *, export_format: str | None = None
) -> DataFrame:
    """Read the live job catalog, with one row per job and its category name."""
    return _read_live_catalog(FleetTables(spark, data_dir, export_format))


def read_run_history(
    spark: SparkSession, data_dir: str, *, export_format: str | None = None
) -> DataFrame:
    """Read run history using its declared schema."""
    return FleetTables(spark, data_dir, export_format).run_history


def read_backup_headers(
    spark: SparkSession, data_dir: str, *, export_format: str | None = None
) -> DataFrame:
    """Read backup headers using their declared schema."""
    return FleetTables(spark, data_dir, export_format).backup_headers


def read_backup_files(
    spark: SparkSession, data_dir: str, *, export_format: str | None = None
) -> DataFrame:
    """Read backup file lists using their declared schema."""
    return FleetTables(spark, data_dir, export_format).backup_files


def enrich_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add category names to the jobs in every archived snapshot."""
    tables = FleetTables(spark, data_dir)
    return catalog.enrich_category(tables.job_snapshot_archive, tables.job_categories)


def upsert_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job dimension after upserting the live catalog, without applying deletes."""
    tables = FleetTables(spark, data_dir)
    return catalog.upsert_jobs(tables.jobs, _read_live_catalog(tables))


def soft_delete_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job dimension after applying only the soft deletes of a catalog sync."""
    tables = FleetTables(spark, data_dir)
    return catalog.soft_delete_jobs(tables.jobs, _read_live_catalog(tables))


def write_jobs(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Write a job dimension built only from the live catalog and read it back."""
    tables = FleetTables(spark, data_dir)
    monitor = Monitor(spark, state_dir or new_scratch_path(spark, "monitor"))
    monitor.sync_catalog(tables.job_snapshot, tables.job_categories)
    return monitor.jobs


def decode_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history row's integer-encoded date and time with the decoded start time."""
    decoded_df = history.decode_start_time(FleetTables(spark, data_dir).run_history)
    return decoded_df.select(*HISTORY_KEY, "run_date", "run_time", "start_time")


def decode_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history row's integer-encoded duration with its value in seconds."""
    decoded_df = history.decode_duration(FleetTables(spark, data_dir).run_history)
    return decoded_df.select(*HISTORY_KEY, "run_duration", "duration_seconds")


def derive_end_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history row's start time, duration and the end time used for correlation."""
    decoded_df = history.decode_times(FleetTables(spark, data_dir).run_history)
    return decoded_df.select(*HISTORY_KEY, "start_time", "duration_seconds", "end_time")


def label_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history row's status code with its label."""
    labelled_df = history.label_status(FleetTables(spark, data_dir).run_history)
    return labelled_df.select(*HISTORY_KEY, "run_status", "job_status")


def filter_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history rows that report a failure."""
    return history.filter_failed(FleetTables(spark, data_dir).run_history)


def filter_lookback(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    minutes: int = DEFAULT_LOOKBACK_MINUTES,
) -> DataFrame:
    """Return history rows that started within the lookback window, regardless of status."""
    decoded_df = history.decode_start_time(FleetTables(spark, data_dir).run_history)
    return history.filter_lookback(decoded_df, as_of, minutes)


def stage_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    minutes: int = DEFAULT_LOOKBACK_MINUTES,
) -> DataFrame:
    """Return the valid failure rows in the lookback window that are used to build incidents."""
    return history.stage_failures(
        FleetTables(spark, data_dir).run_history, as_of, minutes
    ).distinct()


def split_outcomes_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each staged failure as a run outcome or a step."""
    outcomes_df, steps_df = incidents.split_outcomes_steps(
        _load_staged_failures(spark, data_dir).distinct()
    )
    return outcomes_df.withColumn("row_kind", lit("outcome")).union(
        steps_df.withColumn("row_kind", lit("step"))
    )


def last_failed_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last failed step for each job and failure time, to the second."""
    return incidents.get_last_failed_step(_load_staged_failures(spark, data_dir))


def step_caused_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed runs with a matching failed step."""
    return incidents.get_step_caused_failures(_load_staged_failures(spark, data_dir))


def job_only_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed runs with no matching failed step."""
    return incidents.get_job_only_failures(_load_staged_failures(spark, data_dir))


def step_only_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed steps with no matching failed run."""
    return incidents.get_step_only_failures(_load_staged_failures(spark, data_dir))


def attach_job_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents that match a job in the stored dimension, with their ``job_id``."""
    return ledger.attach_job_key(
        _load_incidents(spark, data_dir), FleetTables(spark, data_dir).jobs
    )


def exclude_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents that are not yet in the stored ledger."""
    return ledger.exclude_logged(
        _load_incidents(spark, data_dir), FleetTables(spark, data_dir).failures
    )


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the surrogate key that a backfill would assign to each unlogged incident."""
    tables = FleetTables(spark, data_dir)
    last_id = last_key(tables.failures, "job_failure_id")
    new_rows_df = ledger.build_ledger_rows(
        exclude_logged(spark, data_dir), tables.jobs, last_id
    )
    return new_rows_df.select(
        "job_failure_id", "server_name", "incident_id", "job_start_time"
    )


def append_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Backfill the stored ledger from all retained history and return the full ledger."""
    tables = FleetTables(spark, data_dir)
    monitor = Monitor.taking_over(
        tables, state_dir or new_scratch_path(spark, "monitor")
    )
    monitor.log_failures(tables.run_history, as_of, minutes=None)
    return monitor.ledger


def join_failure_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger row with its job's current name, category and flags."""
    tables = FleetTables(spark, data_dir)
    return report.join_failure_details(tables.failures, tables.jobs)


def number_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each report row number to its ledger row."""
    columns = ["job_failure_id", "job_start_time", "job_failure_time"]
    return report.number_failures(join_failure_details(spark, data_dir).select(columns))


def filter_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsent ledger rows."""
    return ledger.filter_pending(FleetTables(spark, data_dir).failures)


def count_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unsent ledger rows per server, as shown in the alert banner."""
    return alerts.count_pending(FleetTables(spark, data_dir).failures)


def distinct_pending_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs that have unsent ledger rows."""
    tables = FleetTables(spark, data_dir)
    pending_df = alerts.summarize_pending_jobs(tables.failures, tables.jobs)
    return pending_df.select(
        "job_id", "server_name", "job_name", "job_alert_send_email"
    )


def resolve_recipients(
    spark: SparkSession, data_dir: str, *, policy: AlertPolicy = ALERT_POLICY
) -> DataFrame:
    """Return the alert recipients for each job."""
    recipients_df = alerts.resolve_recipients(
        FleetTables(spark, data_dir).jobs, policy.default_recipient
    )
    return recipients_df.select(
        "job_id", "server_name", "job_alert_send_email", "recipients"
    )


def format_alert_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger row's timestamps formatted for alerts."""
    formatted_df = alerts.format_alert_times(FleetTables(spark, data_dir).failures)
    return formatted_df.select("job_failure_id", "start_text", "failure_text")


def collect_digest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTML table rows for each job's next alert."""
    tables = FleetTables(spark, data_dir)
    digests_df = alerts.collect_digest_rows(tables.failures, tables.jobs)
    return digests_df.select("job_id", "failure_count", "job_failure_ids", "rows_html")


def render_digests(
    spark: SparkSession, data_dir: str, *, policy: AlertPolicy = AlertPolicy()
) -> DataFrame:
    """Preview each job's next alert, including those that have no recipient."""
    tables = FleetTables(spark, data_dir)
    return alerts.render_digests(tables.failures, tables.jobs, policy)


def write_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    as_of: datetime = AS_OF,
    policy: AlertPolicy = AlertPolicy(),
) -> DataFrame:
    """Write alerts that have a recipient to the outbox and return the full outbox."""
    tables = FleetTables(spark, data_dir)
    monitor = Monitor.taking_over(
        tables, state_dir or new_scratch_path(spark, "monitor")
    )
    monitor.write_alerts(as_of, policy)
    return monitor.outbox


def pick_backup_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the representative backup set and database name for each backup."""
    headers_df = FleetTables(spark, data_dir).backup_headers
    return restore.pick_backup_header(headers_df).select(restore.HEADER_COLUMNS)


def filter_restorable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backups that are eligible for a restore plan."""
    return restore.filter_restorable(pick_backup_header(spark, data_dir))


def relocate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backed-up file's original path, size and restore target path."""
    tables = FleetTables(spark, data_dir)
    return restore.relocate_files(
        tables.backup_files, tables.servers, "physical_name", "size_bytes"
    )


def join_backup_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restorable backup with its relocated files."""
    tables = FleetTables(spark, data_dir)
    return restore.join_backup_manifest(
        tables.backup_headers, tables.backup_files, tables.servers
    )


def collect_move_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MOVE clauses for each backup that has a file list."""
    return restore.collect_move_clauses(relocate_files(spark, data_dir))


def render_restore_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the restore commands without storing them."""
    backups_df = filter_restorable(spark, data_dir)
    moves_df = collect_move_clauses(spark, data_dir)
    return restore.render_restore_commands(backups_df, moves_df)


def _read_live_catalog(tables: FleetTables) -> DataFrame:
    return catalog.enrich_category(tables.job_snapshot, tables.job_categories)


def _load_staged_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.stage_failures(FleetTables(spark, data_dir).run_history)


def _load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.classify_failures(_load_staged_failures(spark, data_dir))
