"""Monitoring jobs: collect failures, generate alerts and reports, and maintain the ledger.

A new ``state_dir`` is initialized from the ``jobs`` and ``failures`` tables in ``data_dir``, if
they exist, without modifying them. An existing one resumes from its own state. Reports only read
``state_dir`` and fall back to the tables in ``data_dir`` when it is not given.
"""

from __future__ import annotations

import functools
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetledger.analytics import audits
from fleetledger.concurrency import run_concurrently
from fleetledger.functions.basic import is_true, zero_if_null
from fleetledger.functions.clock import timestamp_literal
from fleetledger.monitor import Monitor, Stage, read_current_tables
from fleetledger.operators import alerts, history, incidents, report, routes
from fleetledger.operators.alerts import AlertPolicy
from fleetledger.operators.history import DEFAULT_LOOKBACK_MINUTES
from fleetledger.operators.joins import lookup_join
from fleetledger.plans.defaults import ALERT_POLICY, AS_OF
from fleetledger.schemas import SENT
from fleetledger.scratch import new_scratch_path
from fleetledger.sources.tables import FleetTables
from fleetledger.streaming import RestorePlanStream

REPORT_VIEW = "failure_report"


def recent_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    minutes: int = DEFAULT_LOOKBACK_MINUTES,
) -> DataFrame:
    """Return job failures in the lookback window with their step and cause, without using state."""
    staged_df = history.stage_failures(
        FleetTables(spark, data_dir).run_history, as_of, minutes
    )
    return incidents.classify_failures(staged_df)


def classify_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate failed outcomes with failed steps over all retained history."""
    return incidents.classify_failures(
        history.stage_failures(FleetTables(spark, data_dir).run_history)
    )


def sync_job_catalog(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Merge the schedulers' catalog into the stored job dimension and return the dimension."""
    tables = FleetTables(spark, data_dir)
    monitor = _open_monitor(tables, state_dir)
    monitor.sync_catalog(tables.job_snapshot, tables.job_categories)
    return monitor.jobs


def monitor_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    as_of: datetime = AS_OF,
    minutes: int = DEFAULT_LOOKBACK_MINUTES,
) -> DataFrame:
    """Sync the catalog, log new incidents in the lookback window and return this run's rows."""
    tables = FleetTables(spark, data_dir)
    monitor = _open_monitor(tables, state_dir)
    monitor.sync_catalog(tables.job_snapshot, tables.job_categories)
    monitor.log_failures(tables.run_history, as_of, minutes)
    return (
        monitor.logged_incidents()
        .filter(col("logged_at") == timestamp_literal(as_of))
        .drop("logged_at")
    )


def build_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    as_of: datetime = AS_OF,
    policy: AlertPolicy = ALERT_POLICY,
) -> DataFrame:
    """Write one message per job with unsent failures, mark them as sent and return the messages."""
    monitor = _open_monitor(FleetTables(spark, data_dir), state_dir)
    monitor.write_alerts(as_of, policy)
    monitor.mark_sent()
    return _read_messages_written_at(monitor, as_of)


def acknowledge_alerts(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Dry-run alerting without a default recipient to identify unrouted failures.

    ``sent_after`` is each row's sent flag when unrouted rows are marked as sent anyway.
    ``sent_after_careful`` is the flag when they stay pending until their job has a recipient.
    """
    tables = FleetTables(spark, data_dir)

    def simulate_alerts(keep_unrouted: bool) -> Monitor:
        monitor = _open_monitor(tables, None)
        monitor.write_alerts(as_of, AlertPolicy(keep_unrouted=keep_unrouted))
        monitor.mark_sent()
        return monitor

    mark_all_run, keep_unrouted_run = run_concurrently(
        spark, simulate_alerts, [False, True]
    )
    deliveries_df = audits.classify_alert_deliveries(
        tables.failures, keep_unrouted_run.outbox
    )
    for name, monitor in (
        ("sent_after", mark_all_run),
        ("sent_after_careful", keep_unrouted_run),
    ):
        sent_flags_df = monitor.ledger.select("job_failure_id", col(SENT).alias(name))
        deliveries_df = deliveries_df.join(sent_flags_df, "job_failure_id")
    return deliveries_df


def failure_report(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    view: str = REPORT_VIEW,
) -> DataFrame:
    """Number all logged failures, newest first, and register the report as a temporary view.

    The view is a snapshot of the state at call time; call again to refresh it.
    """
    tables = read_current_tables(spark, data_dir, state_dir)
    report.build_failure_report(tables.failures, tables.jobs).createOrReplaceTempView(
        view
    )
    return spark.table(view)


def live_failure_report(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    as_of: datetime = AS_OF,
    minutes: int = DEFAULT_LOOKBACK_MINUTES,
    policy: AlertPolicy = ALERT_POLICY,
) -> DataFrame:
    """Run a monitor cycle and return a snapshot of the report and backlog at each ``stage``."""
    state_dir = _open_monitor(FleetTables(spark, data_dir), state_dir).store.root

    def take_snapshot(stage: str) -> DataFrame:
        report_df = failure_report(spark, data_dir, state_dir=state_dir)
        backlog_df = pending_alert_backlog(
            spark, data_dir, state_dir=state_dir, policy=policy
        )
        unsent_counts_df = backlog_df.select(
            "server_name", "server_unsent_rows"
        ).distinct()
        return lookup_join(report_df, unsent_counts_df, ["server_name"], "left").select(
            lit(stage).alias("stage"),
            *report_df.columns,
            zero_if_null("server_unsent_rows").alias("server_unsent_rows"),
        )

    snapshots = [take_snapshot("before")]
    monitor_failures(spark, data_dir, state_dir=state_dir, as_of=as_of, minutes=minutes)
    snapshots.append(take_snapshot("collected"))
    build_alerts(spark, data_dir, state_dir=state_dir, as_of=as_of, policy=policy)
    return functools.reduce(DataFrame.union, [*snapshots, take_snapshot("alerted")])


def monitor_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    as_of: datetime = AS_OF,
    minutes: int = DEFAULT_LOOKBACK_MINUTES,
    policy: AlertPolicy = ALERT_POLICY,
) -> DataFrame:
    """Collect failures, write alerts and return the report, flagging rows emailed in this run."""
    tables = FleetTables(spark, data_dir)
    monitor = _open_monitor(tables, state_dir)
    monitor.run_cycle(
        tables.job_snapshot,
        tables.job_categories,
        tables.run_history,
        as_of,
        minutes,
        policy,
    )
    mailed_df = alerts.explode_message_failures(
        _read_messages_written_at(monitor, as_of)
    ).select("job_failure_id", lit(True).alias("mailed_now"))
    flagged_df = monitor.ledger.join(mailed_df, "job_failure_id", "left")
    return report.build_failure_report(
        flagged_df.withColumn("mailed_now", is_true("mailed_now")),
        monitor.jobs,
        "mailed_now",
    )


def resume_monitor_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    as_of: datetime = AS_OF,
    minutes: int = DEFAULT_LOOKBACK_MINUTES,
    policy: AlertPolicy = ALERT_POLICY,
) -> DataFrame:
    """Simulate crash recovery and return stored row counts per server.

    The cycle is interrupted after the ledger append and again after the outbox write, then run to
    completion, then rerun. Attempts share only the state directory. The resulting counts must
    match those of a single cycle.
    """
    tables = FleetTables(spark, data_dir)
    state_dir = state_dir or new_scratch_path(spark, "monitor")
    inputs = (tables.job_snapshot, tables.job_categories, tables.run_history)
    for stop_after in (Stage.LEDGER, Stage.OUTBOX, None, None):
        _open_monitor(tables, state_dir).run_cycle(
            *inputs, as_of, minutes, policy, stop_after
        )
    monitor = Monitor(spark, state_dir)
    return audits.summarize_state_by_server(
        monitor.jobs, monitor.ledger, monitor.outbox
    )


def bootstrap_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Initialize the monitor from empty state, backfill all history and count incidents per job."""
    tables = FleetTables(spark, data_dir)
    monitor = Monitor(spark, state_dir or new_scratch_path(spark, "monitor"))
    monitor.sync_catalog(tables.job_snapshot, tables.job_categories)
    monitor.log_failures(tables.run_history, as_of, minutes=None)
    monitor.verify()
    return audits.summarize_incidents_by_job(monitor.jobs, monitor.ledger)


def repair_step_only_rows(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Update step-only ledger rows with their late-arriving outcomes and return the repairs."""
    tables = FleetTables(spark, data_dir)
    monitor = _open_monitor(tables, state_dir)
    monitor.repair_step_only_rows(tables.run_history)
    return monitor.repairs


def archive_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Archive sent rows from previous months and return ledger and archive row counts."""
    monitor = _open_monitor(FleetTables(spark, data_dir), state_dir)
    monitor.archive_sent_rows(before=datetime(as_of.year, as_of.month, 1))
    return audits.summarize_ledger_by_month(monitor.ledger, monitor.archive)


def compact_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    plans_dir: str | None = None,
) -> DataFrame:
    """Compact the monitor and restore plan stream tables and return file counts before and after.

    Both jobs must be stopped during compaction. They resume normally afterwards.
    """
    results = Monitor(spark, state_dir).compact() if state_dir else []
    if plans_dir:
        servers_df = FleetTables(spark, data_dir).servers
        results += RestorePlanStream(spark, plans_dir, servers_df).compact()
    counts = [
        (result.table.name, result.files_before, result.files_after)
        for result in results
    ]
    return spark.createDataFrame(
        counts, "table string, files_before long, files_after long"
    )


def edit_alert_routes(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Apply the ``route_edits`` table, if it exists, and return the outcome of each edit."""
    tables = FleetTables(spark, data_dir)
    paths = [tables.path("route_edits")] if tables.has("route_edits") else []
    edits_df = spark.read.schema(routes.ROUTE_EDITS).parquet(*paths)
    return _open_monitor(tables, state_dir).edit_routes(edits_df)


def render_failure_rows(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Render each unsent failure as an HTML table row for its alert."""
    tables = read_current_tables(spark, data_dir, state_dir)
    rendered_df = alerts.render_failure_rows(tables.failures, tables.jobs)
    return rendered_df.select(
        "job_failure_id", "job_id", "start_text", "failure_text", "row_html"
    )


def pending_alert_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    policy: AlertPolicy = ALERT_POLICY,
) -> DataFrame:
    """Return jobs with unsent failures and their alert recipients, without writing anything."""
    tables = read_current_tables(spark, data_dir, state_dir)
    return alerts.build_pending_backlog(
        tables.failures, tables.jobs, policy.default_recipient
    )


def _open_monitor(tables: FleetTables, state_dir: str | None) -> Monitor:
    return Monitor.taking_over(
        tables, state_dir or new_scratch_path(tables.spark, "monitor")
    )


def _read_messages_written_at(monitor: Monitor, as_of: datetime) -> DataFrame:
    return monitor.outbox.filter(col("written_at") == timestamp_literal(as_of)).drop(
        "written_at"
    )
