"""Synchronize the job dimension with the scheduler catalogs.

The dimension has one row per job ever seen. It is the source of truth for the fleet-wide ``job_id``
and the manually maintained alert routes; all other columns are copied from the scheduler.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from fleetledger.operators.joins import lookup_join, disable_broadcast
from fleetledger.operators.sequences import assign_keys
from fleetledger.schemas import JOB_KEY, JOBS

# Maps snapshot column names to dimension column names.
SNAPSHOT_TO_DIMENSION = {
    "job_name": "job_name",
    "date_created": "job_create_datetime",
    "date_modified": "job_last_modified_datetime",
    "job_category_name": "job_category_name",
    "enabled": "is_enabled",
}


def enrich_category(snapshot: DataFrame, categories: DataFrame) -> DataFrame:
    """Deduplicate the snapshot and add ``job_category_name`` (``''`` for unknown categories)."""
    enriched = lookup_join(
        snapshot.distinct(), categories, ["server_name", "category_id"], "left"
    )
    return enriched.select(
        *snapshot.columns, coalesce("category_name", lit("")).alias("job_category_name")
    )


def sync_jobs(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Apply upserts and soft deletes from a full, enriched snapshot in one join."""
    existing_jobs = _soft_delete_missing_jobs(
        _update_modified_jobs(_join_catalog(jobs, catalog))
    ).select(JOBS.names)
    return existing_jobs.unionByName(
        _build_new_jobs(jobs, catalog), allowMissingColumns=True
    )


def upsert_jobs(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Insert new jobs and update modified ones, preserving existing ids and alert routes.

    Nothing is deleted, so this is also safe for a catalog that covers only part of the fleet.
    """
    existing_jobs = _update_modified_jobs(_join_catalog(jobs, catalog)).select(
        JOBS.names
    )
    return existing_jobs.unionByName(
        _build_new_jobs(jobs, catalog), allowMissingColumns=True
    )


def soft_delete_jobs(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flag jobs missing from the catalog as disabled and deleted. Their ledger rows stay valid."""
    return _soft_delete_missing_jobs(_join_catalog(jobs, catalog)).select(JOBS.names)


def find_out_of_sync_jobs(jobs: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the keys of the jobs that :func:`sync_jobs` would insert or change."""
    live = snapshot.select(*JOB_KEY, "date_modified").distinct()
    is_new = col("job_id").isNull()
    is_modified = col("date_modified") > col("job_last_modified_datetime")
    needs_delete = col("date_modified").isNull() & (
        col("is_enabled") | ~col("is_deleted")
    )
    return (
        jobs.join(live, JOB_KEY, "full")
        .filter(is_new | is_modified | needs_delete)
        .select(JOB_KEY)
    )


def detect_catalog_drift(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find differences that a sync would miss because the job's modified time has not advanced.

    Returns one row per job and differing attribute, with the stored and live values as strings.
    """
    attributes = {
        "name": "job_name",
        "category": "job_category_name",
        "enabled": "is_enabled",
        "deleted": "is_deleted",
    }
    comparisons = [
        struct(
            lit(attribute).alias("attribute"),
            col(column).cast("string").alias("stored_value"),
            _live_column(column).cast("string").alias("live_value"),
        )
        for attribute, column in attributes.items()
    ]
    modified_col = "job_last_modified_datetime"
    return (
        _join_catalog(jobs, catalog)
        .filter(_live_column(modified_col) <= col(modified_col))
        .withColumn("went_backwards", _live_column(modified_col) < col(modified_col))
        .select("*", inline(array(*comparisons)))
        .filter(col("stored_value") != col("live_value"))
        .select(
            "job_id",
            "attribute",
            "server_name",
            "stored_value",
            "live_value",
            "went_backwards",
        )
    )


def _map_to_dimension(catalog: DataFrame) -> DataFrame:
    mapped_cols = [
        col(source).alias(target) for source, target in SNAPSHOT_TO_DIMENSION.items()
    ]
    live = struct(*mapped_cols, lit(False).alias("is_deleted"))
    return disable_broadcast(catalog.select(*JOB_KEY, live.alias("live")))


def _join_catalog(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    return jobs.join(_map_to_dimension(catalog), JOB_KEY, "left")


def _live_column(column: str) -> Column:
    return col(f"live.{column}")


def _update_modified_jobs(joined: DataFrame) -> DataFrame:
    is_modified = _live_column("job_last_modified_datetime") > col(
        "job_last_modified_datetime"
    )
    columns = [*SNAPSHOT_TO_DIMENSION.values(), "is_deleted"]
    return joined.withColumns(
        {
            name: when(is_modified, _live_column(name)).otherwise(col(name))
            for name in columns
        }
    )


def _soft_delete_missing_jobs(joined: DataFrame) -> DataFrame:
    is_missing = col("live").isNull()
    return joined.withColumns(
        {
            "is_enabled": col("is_enabled") & ~is_missing,
            "is_deleted": col("is_deleted") | is_missing,
        }
    )


def _build_new_jobs(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    new_jobs = (
        _map_to_dimension(catalog)
        .join(jobs, JOB_KEY, "left_anti")
        .select(*JOB_KEY, "live.*")
    )
    return assign_keys(new_jobs, jobs, "job_id", JOB_KEY)
