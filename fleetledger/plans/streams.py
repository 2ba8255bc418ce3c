"""Incremental ``availableNow`` runs of the streaming jobs, to be scheduled every few minutes.

Each job processes the files added to its source tables since its last run with the same
``state_dir``, stops, and returns all output so far. Records awaiting later input remain in state.
To run a job continuously or finalize it, use :mod:`fleetledger.streaming` directly.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetledger import streaming
from fleetledger.functions.commands import Quoting
from fleetledger.monitor import Monitor
from fleetledger.operators.alerts import AlertPolicy
from fleetledger.operators.history import DEFAULT_LOOKBACK_MINUTES
from fleetledger.plans.defaults import ALERT_POLICY, AS_OF
from fleetledger.scratch import new_scratch_path
from fleetledger.sources.tables import FleetTables
from fleetledger.streaming.jobs import StreamJob


def stream_polls(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    first_poll: datetime = AS_OF,
    poll_minutes: int = 60,
    minutes: int = DEFAULT_LOOKBACK_MINUTES,
    policy: AlertPolicy = ALERT_POLICY,
) -> DataFrame:
    """Ingest new history, run a monitor cycle per poll time it passes and return the incidents."""
    tables, state_path = _resolve_tables_and_state_dir(spark, data_dir, state_dir)
    Monitor.taking_over(tables, state_path)
    poll_interval = timedelta(minutes=poll_minutes)
    job = streaming.MonitorStream(
        spark,
        state_path,
        tables,
        first_poll,
        poll_interval,
        minutes=minutes,
        policy=policy,
    )
    _run_available_now(job, tables, "run_history")
    return job.monitor.logged_incidents()


def stream_dedup(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Deduplicate new history rows and write each exactly once."""
    tables, state_path = _resolve_tables_and_state_dir(spark, data_dir, state_dir)
    job = streaming.DedupHistoryStream(spark, state_path)
    _run_available_now(job, tables, "run_history")
    return job.rows


def stream_classify(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Emit incidents after allowing one day for late-arriving steps and outcomes."""
    tables, state_path = _resolve_tables_and_state_dir(spark, data_dir, state_dir)
    job = streaming.IncidentStream(spark, state_path)
    _run_available_now(job, tables, "run_history")
    return job.incidents


def stream_rates(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Emit each server's failure rate for finalized time windows."""
    tables, state_path = _resolve_tables_and_state_dir(spark, data_dir, state_dir)
    job = streaming.FailureRateStream(spark, state_path)
    _run_available_now(job, tables, "run_history")
    return job.rows


def stream_health(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Emit an event for each job that has gone down or recovered."""
    tables, state_path = _resolve_tables_and_state_dir(spark, data_dir, state_dir)
    job = streaming.JobHealthStream(spark, state_path)
    _run_available_now(job, tables, "run_history")
    return job.events


def stream_catalog(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Apply new catalog snapshots to the job dimension."""
    tables, state_path = _resolve_tables_and_state_dir(spark, data_dir, state_dir)
    job = streaming.CatalogSyncStream(spark, state_path, tables.job_categories)
    _run_available_now(job, tables, "job_snapshot_archive")
    return job.jobs


def stream_digests(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    policy: AlertPolicy = ALERT_POLICY,
) -> DataFrame:
    """Write one digest per job for each closed hourly window of the ledger, plus any follow-ups."""
    tables, state_path = _resolve_tables_and_state_dir(spark, data_dir, state_dir)
    job = streaming.HourlyAlertStream(spark, state_path, tables.jobs, policy)
    _run_available_now(job, tables, "failures")
    return job.outbox.union(job.follow_ups)


def stream_plans(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    quoting: Quoting = Quoting.QUOTED,
) -> DataFrame:
    """Recompute restore plans for backups affected by new headers or file lists."""
    tables, state_path = _resolve_tables_and_state_dir(spark, data_dir, state_dir)
    job = streaming.RestorePlanStream(spark, state_path, tables.servers, quoting)
    _run_available_now(job, tables, "backup_headers", "backup_files")
    return job.plans


def _resolve_tables_and_state_dir(
    spark: SparkSession, data_dir: str, state_dir: str | None
) -> tuple[FleetTables, str]:
    return FleetTables(spark, data_dir), state_dir or new_scratch_path(spark, "stream")


def _run_available_now(job: StreamJob, tables: FleetTables, *table_names: str) -> None:
    # Use a glob pattern so a table can be streamed from either a directory or a single file.
    patterns = {name: tables.folder + "/{" + name + ".parquet}" for name in table_names}
    streams = [
        streaming.read_stream(tables.spark, path, name)
        for name, path in patterns.items()
    ]
    job.start(*streams, availableNow=True).awaitTermination()
