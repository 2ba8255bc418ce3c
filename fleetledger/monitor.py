"""The failure monitor: a job dimension, a failure ledger and an outbox in one state directory.

Every update is idempotent and moves the stored state from one consistent version to the next, so
a run that crashes at any point can safely be restarted.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from fleetledger import schemas
from fleetledger.functions.clock import timestamp_literal, truncate_to_month
from fleetledger.operators import alerts, catalog, history, incidents, routes
from fleetledger.operators.alerts import AlertPolicy
from fleetledger.operators.constraints import References, Unique, enforce_constraints
from fleetledger.operators.history import DEFAULT_LOOKBACK_MINUTES
from fleetledger.operators.joins import lookup_join, disable_broadcast
from fleetledger.operators.ledger import (
    acknowledge,
    apply_repairs,
    exclude_logged,
    filter_pending,
    find_late_outcome_repairs,
    build_ledger_rows,
)
from fleetledger.operators.report import build_failure_report
from fleetledger.operators.sequences import last_key
from fleetledger.schemas import BOOLEAN, DATE, LONG, SENT, STRING, TIME, build_schema
from fleetledger.scratch import materialize, scratch_scope
from fleetledger.sources.compaction import CompactionResult, compact
from fleetledger.sources.store import Store, Table
from fleetledger.sources.tables import FleetTables

JOBS = Table("jobs", schemas.JOBS)
LEDGER = Table(
    "ledger", build_schema(schemas.FAILURES, failure_kind=STRING, logged_at=TIME)
)
ARCHIVE = Table(
    "archive", build_schema(LEDGER.schema, failure_month=DATE), "failure_month"
)
# Deduplicated history from streaming ingestion. A poll reads only its lookback window's partitions.
LANDED_HISTORY = Table("run_history", schemas.RUN_HISTORY, "run_date")
QUARANTINE = Table("quarantine", build_schema(schemas.RUN_HISTORY, reason=STRING))
OUTBOX = Table(
    "outbox",
    build_schema(
        job_id=LONG,
        server_name=STRING,
        profile_name=STRING,
        recipients=STRING,
        subject=STRING,
        body_format=STRING,
        body=STRING,
        failure_count=LONG,
        job_failure_ids=ArrayType(LONG),
        written_at=TIME,
    ),
)
REPAIRS = Table(
    "repairs",
    build_schema(
        job_failure_id=LONG,
        server_name=STRING,
        instance_id=LONG,
        old_start_time=TIME,
        job_start_time=TIME,
        job_failure_message=STRING,
        has_email_been_sent_to_operator=BOOLEAN,
    ),
)
# Sent status is tracked separately to avoid rewriting the ledger. Ids are added to ALERTED when
# their messages are written, move to ACKNOWLEDGED when they are marked sent, and are merged into
# the ledger's sent flag the next time a maintenance job rewrites it.
ALERTED = Table("alerted", build_schema(job_failure_id=LONG))
ACKNOWLEDGED = Table("acknowledged", build_schema(job_failure_id=LONG))

_LAST_FAILURE_ID = "last_failure_id"


class Stage(str, Enum):
    """The steps of a monitor cycle, in order."""

    CATALOG = "catalog"
    LEDGER = "ledger"
    OUTBOX = "outbox"
    SENT_FLAGS = "sent_flags"


class Monitor:
    """Manages the monitor state in ``state_dir``. A new directory starts with empty tables."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.spark = spark
        self.store = Store(spark, state_dir)

    @classmethod
    def taking_over(cls, tables: FleetTables, state_dir: str) -> Monitor:
        """Open the state; if it is new, bootstrap it from ``jobs`` and ``failures`` in ``tables``.

        The source tables are read in place, so adopting a large ledger copies no data. If neither
        exists, the monitor starts empty.
        """
        monitor = cls(tables.spark, state_dir)
        if not monitor.store.version:
            sources = {JOBS: "jobs", LEDGER: "failures"}
            monitor.store.adopt(
                {
                    table: tables.path(name)
                    for table, name in sources.items()
                    if tables.has(name)
                }
            )
        return monitor

    @property
    def jobs(self) -> DataFrame:
        """The job dimension."""
        return self.store.read(JOBS)

    @property
    def ledger(self) -> DataFrame:
        """The live ledger. ``failure_kind`` and ``logged_at`` are null in adopted rows."""
        return acknowledge(self.store.read(LEDGER), self.store.read(ACKNOWLEDGED))

    @property
    def archive(self) -> DataFrame:
        """The rows archived from the live ledger."""
        return self.store.read(ARCHIVE)

    @property
    def outbox(self) -> DataFrame:
        """All messages written so far, for a mail sender to consume."""
        return self.store.read(OUTBOX)

    @property
    def quarantine(self) -> DataFrame:
        """Failed history rows that could not be logged, with the rejection reason."""
        return self.store.read(QUARANTINE)

    @property
    def repairs(self) -> DataFrame:
        """The corrections made to ledger rows, with their previous start times."""
        return self.store.read(REPAIRS)

    def run_cycle(
        self,
        snapshot: DataFrame,
        categories: DataFrame,
        run_history: DataFrame,
        as_of: datetime,
        minutes: int | None = DEFAULT_LOOKBACK_MINUTES,
        policy: AlertPolicy = AlertPolicy(),
        stop_after: Stage | None = None,
    ) -> None:
        """Sync the catalog, log new failures, write their alerts and mark them sent.

        A cycle is identified by its run time and lookback. Rerunning it skips completed stages,
        so replaying a complete cycle writes nothing.
        """
        cycle_id = f"{as_of.isoformat()}/{minutes}"
        stages = {
            Stage.CATALOG: lambda: self.sync_catalog(snapshot, categories),
            Stage.LEDGER: lambda: self.log_failures(run_history, as_of, minutes),
            Stage.OUTBOX: lambda: self.write_alerts(as_of, policy),
            Stage.SENT_FLAGS: self.mark_sent,
        }
        for stage, run_stage in stages.items():
            if self.store.mark(stage.value) != cycle_id:
                run_stage()
                self.store.publish(marks={stage.value: cycle_id})
            if stage == stop_after:
                return

    def sync_catalog(self, snapshot: DataFrame, categories: DataFrame) -> None:
        """Merge a full snapshot of the fleet's jobs into the job dimension."""
        if catalog.find_out_of_sync_jobs(self.jobs, snapshot).isEmpty():
            return
        with scratch_scope(self.spark):
            synced = catalog.sync_jobs(
                self.jobs, catalog.enrich_category(snapshot, categories)
            )
            self.store.publish(replace={JOBS: synced})

    def edit_routes(self, edits: DataFrame) -> DataFrame:
        """Set or clear alert routes, and return the outcome of each edit.

        See :mod:`fleetledger.operators.routes`. Reapplying the same edits writes nothing.
        """
        validated_edits = materialize(routes.validate_edits(self.jobs, edits))
        updated_jobs = routes.apply_edits(self.jobs, validated_edits)
        if not updated_jobs.filter("changed").isEmpty():
            self.store.publish(replace={JOBS: updated_jobs})
        return validated_edits

    def log_failures(
        self,
        run_history: DataFrame,
        as_of: datetime,
        minutes: int | None = DEFAULT_LOOKBACK_MINUTES,
    ) -> None:
        """Append new incidents from the lookback window, or all history if ``minutes`` is None.

        Failed rows with invalid timestamps, missing values or unknown jobs are quarantined.
        """
        jobs = self.jobs
        all_logged = self.store.read(LEDGER).unionByName(
            self.archive.drop("failure_month")
        )
        staged = history.stage_failures(run_history, as_of, minutes)
        rejected = history.get_rejected_failures(
            run_history, jobs, as_of, minutes, self.quarantine
        )
        # Only the first run has to scan the ledger for its maximum id.
        last_id = self.store.mark(_LAST_FAILURE_ID) or last_key(
            all_logged, "job_failure_id"
        )
        with scratch_scope(self.spark):
            logged_keys = history.filter_keys_by_instance_range(all_logged, staged)
            unlogged = exclude_logged(incidents.classify_failures(staged), logged_keys)
            new_rows = build_ledger_rows(unlogged, jobs, last_id)
            self.store.publish(
                append={
                    LEDGER: new_rows.withColumn("logged_at", timestamp_literal(as_of)),
                    QUARANTINE: rejected,
                },
                marks={_LAST_FAILURE_ID: last_id + new_rows.count()},
            )

    def write_alerts(
        self, as_of: datetime, policy: AlertPolicy = AlertPolicy()
    ) -> None:
        """Write a message to the outbox for each job that has unsent rows and a recipient."""
        # Avoid duplicate alerts if an earlier run crashed after writing its messages.
        self.mark_sent()
        with scratch_scope(self.spark):
            pending = materialize(filter_pending(self.ledger))
            if pending.isEmpty():
                return
            jobs = self.jobs
            messages = alerts.outbox_messages(pending, jobs, policy)
            self.store.publish(
                append={
                    OUTBOX: messages.withColumn("written_at", timestamp_literal(as_of)),
                    ALERTED: alerts.get_failure_ids_to_acknowledge(
                        pending, jobs, policy
                    ),
                }
            )

    def mark_sent(self) -> None:
        """Mark rows processed by :meth:`write_alerts` as sent, excluding any appended since."""
        if self.store.has(ALERTED):
            self.store.publish(
                append={ACKNOWLEDGED: self.store.read(ALERTED)}, clear=[ALERTED]
            )

    def report(self) -> DataFrame:
        """Build the numbered failure report from the live ledger."""
        return build_failure_report(self.ledger, self.jobs)

    def logged_incidents(self) -> DataFrame:
        """Return the ledger rows logged by this monitor, with their job's GUID."""
        logged_rows = self.ledger.filter(col("logged_at").isNotNull())
        guids = disable_broadcast(self.jobs.select("job_id", "job_id_guid"))
        return lookup_join(logged_rows, guids, ["job_id"]).select(
            "job_failure_id",
            "logged_at",
            "server_name",
            "job_id",
            *incidents.INCIDENT_DETAILS,
            SENT,
        )

    def repair_step_only_rows(self, run_history: DataFrame) -> None:
        """Backfill the run's start time and message for steps logged before its outcome arrived."""
        with scratch_scope(self.spark):
            staged = history.stage_failures(run_history)
            repairs = materialize(find_late_outcome_repairs(self.ledger, staged))
            if not repairs.isEmpty():
                self.store.publish(
                    append={REPAIRS: repairs},
                    replace={LEDGER: apply_repairs(self.ledger, repairs)},
                    clear=[ACKNOWLEDGED],
                )

    def archive_sent_rows(self, before: datetime) -> None:
        """Archive sent rows with a failure time earlier than ``before``, and compact the rest."""
        ledger = self.ledger
        should_archive = col(SENT) & (
            col("job_failure_time") < timestamp_literal(before)
        )
        archived = ledger.filter(should_archive).withColumn(
            "failure_month", truncate_to_month("job_failure_time")
        )
        self.store.publish(
            append={ARCHIVE: archived},
            replace={LEDGER: ledger.filter(~should_archive)},
            clear=[ACKNOWLEDGED],
        )

    def compact(self) -> list[CompactionResult]:
        """Compact the tables that grow every cycle into fewer files, preserving current rows."""
        append_tables = {
            table: self.store.read(table)
            for table in (LANDED_HISTORY, QUARANTINE, OUTBOX, REPAIRS)
        }
        return compact(
            self.store, {**append_tables, LEDGER: self.ledger}, clear=[ACKNOWLEDGED]
        )

    def verify(self) -> None:
        """Raise ``ConstraintViolation`` on duplicate ids or ledger rows with no matching job."""
        constraints = [
            Unique(JOBS.name, "job_id"),
            Unique(LEDGER.name, "job_failure_id"),
            References(LEDGER.name, "job_id", JOBS.name),
        ]
        enforce_constraints(
            {JOBS.name: self.jobs, LEDGER.name: self.store.read(LEDGER)}, constraints
        )


def read_current_tables(
    spark: SparkSession, data_dir: str, state_dir: str | None
) -> FleetTables:
    """Return the tables in ``data_dir``, with the monitor's latest ``jobs`` and ``failures``.

    Both come from the same state version, and access is read-only. If ``state_dir`` is None, they
    are also read from ``data_dir``.
    """
    if state_dir is None:
        return FleetTables(spark, data_dir)
    monitor = Monitor(spark, state_dir)
    if not monitor.store.version:
        raise FileNotFoundError(f"{state_dir} holds no monitor state")
    return _MonitoredTables(spark, data_dir, monitor=monitor)


@dataclass(frozen=True)
class _MonitoredTables(FleetTables):
    monitor: Monitor = field(kw_only=True)

    def read(self, name: str) -> DataFrame:
        if name == "failures":
            return self.monitor.ledger.select(schemas.FAILURES.names)
        return self.monitor.jobs if name == "jobs" else super().read(name)
