"""Load exported job catalogs and backup manifests into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetledger.functions.basic import is_true
from fleetledger.operators.catalog import enrich_category
from fleetledger.operators.copies import deduplicate
from fleetledger.operators.joins import disable_broadcast
from fleetledger.schemas import BACKUP_KEY
from fleetledger.sources.store import publish_result
from fleetledger.sources.tables import FleetTables


def load_job_catalog(spark: SparkSession, export_dir: str, fmt: str) -> DataFrame:
    """Load an exported snapshot as one row per job, enriched with its category name."""
    exports = FleetTables(spark, export_dir, fmt)
    return enrich_category(exports.job_snapshot, exports.job_categories)


def load_backup_headers(
    spark: SparkSession, export_dir: str, fmt: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate exported backup headers, publish them as a table and return it."""
    headers_df = FleetTables(spark, export_dir, fmt).backup_headers
    return publish_result(
        deduplicate(headers_df, BACKUP_KEY), output_dir, "backup_headers"
    )


def load_backup_files(
    spark: SparkSession,
    export_dir: str,
    fmt: str,
    headers_df: DataFrame,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate exported backup file lists, publish them as a table and return it.

    ``has_header`` is false for lists with no matching header, which restore plans cannot use.
    """
    files_df = deduplicate(FleetTables(spark, export_dir, fmt).backup_files, BACKUP_KEY)
    header_keys_df = (
        headers_df.select(BACKUP_KEY).distinct().withColumn("has_header", lit(True))
    )
    # The file lists are already partitioned by the join key, so only the header keys are shuffled.
    joined_df = files_df.join(
        disable_broadcast(header_keys_df), list(BACKUP_KEY), "left"
    )
    flagged_df = joined_df.withColumn("has_header", is_true("has_header"))
    return publish_result(flagged_df, output_dir, "backup_files")
