"""Backup manifest jobs: restore planning, restore validation and backup reporting."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetledger.analytics import backup_health, backup_sets, recovery, restore_checks
from fleetledger.functions.commands import Quoting
from fleetledger.operators import restore
from fleetledger.plans.defaults import AS_OF, RESTORE_TARGET
from fleetledger.sources.store import publish_result
from fleetledger.sources.tables import FleetTables


def plan_restores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    quoting: Quoting = Quoting.QUOTED,
    export_format: str | None = None,
) -> DataFrame:
    """Write and return one restore command per backup, overwriting any previous plans."""
    plans = restore.plan_restores(
        *_read_restore_inputs(spark, data_dir, export_format), quoting
    )
    return publish_result(plans, output_dir, "restore_plans")


def plan_restores_quoted(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Plan restores with escaped names and no length limit, so that every command is valid."""
    return plan_restores(spark, data_dir, output_dir=output_dir, quoting=Quoting.QUOTED)


def plan_restores_verbatim(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Plan restores without escaping, truncated to 4,000 characters to match legacy tooling."""
    return plan_restores(
        spark, data_dir, output_dir=output_dir, quoting=Quoting.VERBATIM
    )


def relocate_backup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the target restore path for each file in each backup."""
    tables = FleetTables(spark, data_dir)
    return restore.relocate_files(tables.backup_files, tables.servers)


def restore_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each backup's restore command and list any issues."""
    return restore_checks.check_restore_readiness(
        *_read_restore_inputs(spark, data_dir)
    )


def restore_path_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that would overwrite each other if a server restored all its databases."""
    return restore_checks.find_path_collisions(*_read_restore_inputs(spark, data_dir))


def restore_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disk space that each server directory needs for a complete restore."""
    return restore_checks.compute_restore_capacity(
        *_read_restore_inputs(spark, data_dir)
    )


def restore_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the encryption keys that each server needs to restore its backups."""
    tables = FleetTables(spark, data_dir)
    return restore_checks.list_required_encryption_keys(
        tables.backup_headers, tables.backup_files
    )


def database_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect file changes between full backups, which invalidate saved restore commands."""
    tables = FleetTables(spark, data_dir)
    return restore_checks.detect_database_file_changes(
        tables.backup_headers, tables.backup_files
    )


def backup_set_catalog(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write one row per backup set, indicating whether it is complete and restorable."""
    catalog = backup_sets.set_catalog(FleetTables(spark, data_dir).backup_headers)
    return publish_result(catalog, output_dir, "backup_sets")


def log_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each database's log backup chain."""
    return recovery.find_log_chain_gaps(FleetTables(spark, data_dir).backup_headers)


def point_in_time_restore_chain(
    spark: SparkSession, data_dir: str, *, target: datetime = RESTORE_TARGET
) -> DataFrame:
    """Select the full, differential and log sets needed to restore each database to ``target``."""
    return recovery.build_restore_chains(
        FleetTables(spark, data_dir).backup_headers, target
    )


def point_in_time_restore_script(
    spark: SparkSession, data_dir: str, *, target: datetime = RESTORE_TARGET
) -> DataFrame:
    """Generate statements to restore each database to ``target``, including striped backups."""
    return recovery.build_restore_script(*_read_restore_inputs(spark, data_dir), target)


def recovery_fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each recovery fork to its root to identify backups with a shared lineage."""
    return recovery.build_fork_lineage(FleetTables(spark, data_dir).backup_headers)


def backup_freshness(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report each database's potential data loss at ``as_of`` and its historical maximum."""
    return backup_health.backup_freshness(
        FleetTables(spark, data_dir).backup_headers, as_of
    )


def backup_storage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly backup volume, compression and throughput per server and backup type."""
    return backup_health.storage_summary(FleetTables(spark, data_dir).backup_headers)


def forecast_backup_growth(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit a trend to each database's full backups and forecast their size in 30 days."""
    return backup_health.forecast_growth(
        FleetTables(spark, data_dir).backup_headers, as_of
    )


def obsolete_backup_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    retention_days: int = 14,
) -> DataFrame:
    """Write a review list of backup files not needed for any restore in the retention period."""
    headers = FleetTables(spark, data_dir).backup_headers
    obsolete = backup_health.obsolete_paths(
        headers, as_of - timedelta(days=retention_days)
    )
    return publish_result(obsolete, output_dir, "obsolete_backup_paths")


def _read_restore_inputs(
    spark: SparkSession, data_dir: str, export_format: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = FleetTables(spark, data_dir, export_format)
    return tables.backup_headers, tables.backup_files, tables.servers
