"""Reports on jobs and their runs, built from run history and the job catalog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetledger.analytics import catalog_history, load, reliability, runs, sketches
from fleetledger.operators import catalog
from fleetledger.plans.defaults import AS_OF
from fleetledger.sources.store import publish_result
from fleetledger.sources.tables import FleetTables


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List differences between the catalog and the job dimension that a sync will not resolve."""
    tables = FleetTables(spark, data_dir)
    live_catalog = catalog.enrich_category(tables.job_snapshot, tables.job_categories)
    return catalog.detect_catalog_drift(tables.jobs, live_catalog)


def job_catalog_versions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each job's name, category and enabled flag."""
    versions = catalog_history.build_job_versions(
        FleetTables(spark, data_dir).job_snapshot_archive
    )
    return publish_result(versions, output_dir, "job_versions")


def reconstruct_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct runs by assigning each step row to the job's next outcome row."""
    return runs.reconstruct_runs(FleetTables(spark, data_dir).run_history)


def job_reliability_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report run counts, failure rate, median duration and latest result for each current job."""
    tables = FleetTables(spark, data_dir)
    return reliability.build_job_scorecard(tables.run_history, tables.job_snapshot)


def job_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each job's consecutive failed runs into outages, with the time to recovery."""
    return reliability.find_outage_episodes(FleetTables(spark, data_dir).run_history)


def masked_step_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed steps in runs that reported success."""
    return runs.find_masked_step_failures(FleetTables(spark, data_dir).run_history)


def retry_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the success rate and cost of retries for each retried step."""
    return runs.compute_retry_effectiveness(FleetTables(spark, data_dir).run_history)


def slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs that took far longer than recent runs of the same job."""
    return reliability.find_slow_runs(FleetTables(spark, data_dir).run_history)


def overdue_jobs(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find enabled jobs that have stopped running, which failure monitoring cannot detect."""
    tables = FleetTables(spark, data_dir)
    return reliability.find_overdue_jobs(tables.run_history, tables.job_snapshot, as_of)


def server_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scheduler's hourly load and peak run concurrency."""
    return load.compute_server_hourly_load(FleetTables(spark, data_dir).run_history)


def failure_rate_around_job_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare failure rates in the weeks before and after each job edit to detect regressions."""
    tables = FleetTables(spark, data_dir)
    snapshots = tables.job_snapshot.unionByName(
        tables.job_snapshot_archive.drop("snapshot_at")
    )
    return reliability.compute_failure_rate_around_edits(tables.run_history, snapshots)


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail run durations per job category and for the fleet."""
    tables = FleetTables(spark, data_dir)
    return sketches.compute_duration_percentiles(tables.run_history, tables.jobs)
