"""Jobs for run history ingestion, decoding and data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetledger.operators import constraints, history
from fleetledger.plans.defaults import AS_OF
from fleetledger.schemas import JOB_KEY
from fleetledger.scratch import new_scratch_path
from fleetledger.sources.history_store import HistoryStore
from fleetledger.sources.store import publish_result
from fleetledger.sources.tables import FleetTables

_NEXT_DELIVERY = AS_OF + timedelta(days=1)


def ingest_history_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    collected_at: datetime = _NEXT_DELIVERY,
) -> DataFrame:
    """Parse raw history records, quarantine malformed ones and return the ingested rows."""
    store = HistoryStore(spark, state_dir or new_scratch_path(spark, "history"))
    store.merge(FleetTables(spark, data_dir).history_exports, collected_at)
    return store.rows.drop("collected_at")


def merge_history_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    collected_at: datetime = _NEXT_DELIVERY,
) -> DataFrame:
    """Merge an export batch into the history store and return a per-file record reconciliation.

    A new ``state_dir`` is first seeded from the ``run_history`` table.
    """
    tables = FleetTables(spark, data_dir)
    store = HistoryStore(spark, state_dir or new_scratch_path(spark, "history"))
    if store.is_empty:
        store.load(tables.run_history)
    merge_summary = store.merge(tables.history_exports, collected_at)
    store.verify()
    return merge_summary


def decode_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode packed dates, times and durations into timestamps and seconds, and label statuses."""
    return history.decode_history(FleetTables(spark, data_dir).run_history)


def quarantine_failed_rows(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine failure records that cannot be logged.

    Writes the full rows and returns their identifying columns and rejection reasons.
    """
    tables = FleetTables(spark, data_dir)
    known_jobs = tables.jobs.select(JOB_KEY).union(tables.job_snapshot.select(JOB_KEY))
    rejected = history.get_rejected_failures(tables.run_history, known_jobs)
    return publish_result(rejected, output_dir, "quarantine").select(
        "server_name",
        "instance_id",
        "job_id_guid",
        "step_id",
        "run_date",
        "run_time",
        "reason",
    )


def check_constraints(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[constraints.Rule] = constraints.FLEET_RULES,
) -> DataFrame:
    """Count the rows that violate each not-null, unique key, foreign key and length constraint."""
    tables = FleetTables(spark, data_dir)
    table_names = {name for rule in rules for name in rule.tables}
    return constraints.check_constraints(
        {name: tables.read(name) for name in table_names}, rules
    )
