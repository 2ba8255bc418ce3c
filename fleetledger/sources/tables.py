"""Read the fleet's tables from a directory using their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from fleetledger import schemas
from fleetledger.sources.exports import read_export
from fleetledger.sources.filesystem import FileSystem


def lowercase_guids(df: DataFrame) -> DataFrame:
    """Normalize GUID columns to lowercase, as all operators expect."""
    guid_columns = schemas.GUID_COLUMNS.intersection(df.columns)
    return df.withColumns({name: lower(name) for name in guid_columns})


def _table_property(name: str, doc: str) -> property:
    return property(lambda tables: tables.read(name), doc=doc)


@dataclass(frozen=True)
class FleetTables:
    """Reader for tables stored under ``folder`` as ``<name>.parquet`` files or directories.

    With ``export_format`` set, it reads exports instead: ``<name>.csv``, ``.json`` or ``.parquet``.
    """

    spark: SparkSession
    folder: str
    export_format: str | None = None

    servers = _table_property(
        "servers", "Registered servers and their default directories."
    )
    job_categories = _table_property("job_categories", "Each server's category lookup.")
    job_snapshot = _table_property("job_snapshot", "The schedulers' live jobs.")
    job_snapshot_archive = _table_property(
        "job_snapshot_archive", "Earlier full snapshots of the jobs."
    )
    run_history = _table_property(
        "run_history", "The schedulers' log of steps and run outcomes."
    )
    history_exports = _table_property(
        "history_exports", "A delivery of history that is still raw text."
    )
    jobs = _table_property("jobs", "The stored job dimension.")
    failures = _table_property("failures", "The stored failure ledger.")
    backup_headers = _table_property(
        "backup_headers", "One row per backup set in a backup file."
    )
    backup_files = _table_property(
        "backup_files", "The database files that each backup lists."
    )

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.{self.export_format or 'parquet'}"

    def has(self, name: str) -> bool:
        """Return whether the named table exists."""
        return FileSystem(self.spark, self.folder).exists(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the named table."""
        schema = schemas.TABLES[name]
        path = self.path(name)
        if self.export_format:
            return lowercase_guids(
                read_export(self.spark, path, schema, self.export_format)
            )
        # Spark returns partition columns last, so restore the declared column order.
        return lowercase_guids(self.spark.read.schema(schema).parquet(path).to(schema))
