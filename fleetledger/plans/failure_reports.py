"""Reports on failure trends, root causes, alerts and monitoring gaps.

If ``state_dir`` is given, reports read the monitor's ledger and job tables from that directory.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetledger.analytics import (
    alert_volume,
    audits,
    backup_health,
    catalog_history,
    dependencies,
    root_causes,
    sketches,
    trends,
)
from fleetledger.monitor import read_current_tables
from fleetledger.operators.alerts import AlertPolicy
from fleetledger.plans.defaults import ALERT_POLICY, AS_OF
from fleetledger.sources.store import publish_result
from fleetledger.sources.tables import FleetTables


def failure_rollup(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Aggregate failures by server, job category and month, with subtotals."""
    tables = read_current_tables(spark, data_dir, state_dir)
    return trends.build_failure_rollup(tables.failures, tables.jobs)


def daily_failure_trend(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Compute daily failure counts per server, with a week-over-week comparison."""
    ledger = read_current_tables(spark, data_dir, state_dir).failures
    return trends.compute_daily_failure_trend(ledger)


def top_failing_steps(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """List the five most frequently failing steps per server, with their latest error."""
    tables = read_current_tables(spark, data_dir, state_dir)
    return trends.find_top_failing_steps(tables.failures, tables.jobs)


def error_signatures(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count step errors by signature and flag those first seen within the last day."""
    ledger = read_current_tables(spark, data_dir, state_dir).failures
    return trends.summarize_error_signatures(ledger, as_of - timedelta(days=1))


def failure_bursts(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Sessionize each server's failures into bursts, so that an outage counts as one event."""
    ledger = read_current_tables(spark, data_dir, state_dir).failures
    return trends.detect_failure_bursts(ledger)


def fleet_wide_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which an error affected far more servers than usual."""
    return trends.detect_fleet_wide_errors(FleetTables(spark, data_dir).run_history)


def failures_with_catalog_as_of(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Join each logged failure to its job's point-in-time name and state."""
    tables = read_current_tables(spark, data_dir, state_dir)
    return catalog_history.join_failures_to_catalog_as_of(
        tables.failures, tables.jobs, tables.job_snapshot_archive
    )


def failures_during_backups(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Find logged failures whose run overlapped a backup on the same server."""
    tables = read_current_tables(spark, data_dir, state_dir)
    return backup_health.failures_during_backups(tables.failures, tables.backup_headers)


def co_failing_job_pairs(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Find pairs of jobs on the same server that repeatedly fail in the same hour."""
    ledger = read_current_tables(spark, data_dir, state_dir).failures
    return dependencies.find_co_failing_job_pairs(ledger)


def co_failure_groups(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Group jobs into connected components of the co-failure graph."""
    ledger = read_current_tables(spark, data_dir, state_dir).failures
    return dependencies.find_co_failure_groups(ledger)


def rank_root_cause_jobs(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Score jobs by their tendency to fail before other jobs do."""
    ledger = read_current_tables(spark, data_dir, state_dir).failures
    return root_causes.rank_root_causes(ledger)


def alert_load_by_recipient(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    policy: AlertPolicy = ALERT_POLICY,
) -> DataFrame:
    """Count the jobs and failures routed to each alert recipient."""
    tables = read_current_tables(spark, data_dir, state_dir)
    return alert_volume.summarize_alert_load_by_recipient(
        tables.failures, tables.jobs, policy.default_recipient
    )


def throttle_alerts(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Return the alerts that would be sent with a one-hour cooldown per job."""
    ledger = read_current_tables(spark, data_dir, state_dir).failures
    return alert_volume.throttle_alerts(ledger)


def reconcile_ledger(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Audit the ledger against retained history for missing, unexpected and duplicate rows."""
    tables = read_current_tables(spark, data_dir, state_dir)
    return audits.reconcile_ledger(tables.run_history, tables.failures)


def lookback_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures that would be missed by polling every 1, 12 or 24 hours."""
    return audits.find_lookback_misses(FleetTables(spark, data_dir).run_history)


def pair_split_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failures reported twice because the job outcome and step end times differ by seconds."""
    return audits.pair_split_incidents(FleetTables(spark, data_dir).run_history)


def approx_distinct_failing_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write daily sketches and estimate distinct failing jobs per day, week and month."""
    ledger = read_current_tables(spark, data_dir, state_dir).failures
    daily_sketches = sketches.build_daily_job_sketches(ledger)
    return sketches.estimate_distinct_failing_jobs(
        publish_result(daily_sketches, output_dir, "daily_job_sketches")
    )


def approx_frequent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find error signatures that account for at least 1% of failed and retried steps."""
    return sketches.find_frequent_errors(FleetTables(spark, data_dir).run_history)
