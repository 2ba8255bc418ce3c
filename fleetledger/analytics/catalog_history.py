"""Job catalog change history, which the job dimension loses when it is overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, max_by, struct, when

from fleetledger.functions.basic import is_true
from fleetledger.operators.joins import asof_join, lookup_join
from fleetledger.schemas import JOB_KEY

TRACKED_COLUMNS = ["job_name", "enabled", "category_id"]


def build_job_versions(archive: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each job, tracking its name, category and enabled flag.

    A version ends at the server's first snapshot in which the job is changed or missing. Window
    partitions hold one row per snapshot, so their size depends only on snapshot frequency.
    """
    server_window = Window.partitionBy("server_name").orderBy("snapshot_at")
    snapshots = (
        archive.select("server_name", "snapshot_at")
        .distinct()
        .withColumn("next_snapshot", lead("snapshot_at").over(server_window))
    )
    job_window = Window.partitionBy(JOB_KEY).orderBy("snapshot_at")
    tracked_values = struct(*TRACKED_COLUMNS)
    is_same_version = is_true(
        (lag("next_snapshot").over(job_window) == col("snapshot_at"))
        & lag(tracked_values).over(job_window).eqNullSafe(tracked_values)
    )
    in_next_snapshot = is_true(
        lead("snapshot_at").over(job_window) == col("next_snapshot")
    )
    end_reason = when(in_next_snapshot, "changed").when(
        col("next_snapshot").isNotNull(), "removed"
    )
    return (
        lookup_join(
            _select_job_snapshots(archive), snapshots, ["server_name", "snapshot_at"]
        )
        .withColumns({"begins": ~is_same_version, "fate": end_reason})
        .withColumn("version_no", count_if("begins").over(job_window).cast("int"))
        .groupBy(*JOB_KEY, "version_no", *TRACKED_COLUMNS)
        .agg(
            F.min("snapshot_at").alias("valid_from"),
            max_by("next_snapshot", "snapshot_at").alias("valid_to"),
            max_by("fate", "snapshot_at").alias("ended_by"),
        )
    )


def join_failures_to_catalog_as_of(
    ledger: DataFrame, jobs: DataFrame, archive: DataFrame
) -> DataFrame:
    """Join each ledger row to its job's latest catalog snapshot as of the failure time."""
    current_jobs = jobs.select("job_id", *JOB_KEY, col("job_name").alias("name_now"))
    failures = lookup_join(ledger.drop("server_name"), current_jobs, ["job_id"])
    enriched = asof_join(
        failures,
        _select_job_snapshots(archive),
        JOB_KEY,
        "job_failure_time",
        "snapshot_at",
    )
    return enriched.select(
        "job_failure_id",
        "job_id",
        "job_failure_time",
        "snapshot_at",
        col("job_name").alias("name_then"),
        col("enabled").alias("enabled_then"),
        col("category_id").alias("category_id_then"),
        "name_now",
        (col("job_name") != col("name_now")).alias("renamed"),
    )


def _select_job_snapshots(archive: DataFrame) -> DataFrame:
    return archive.select(*JOB_KEY, "snapshot_at", *TRACKED_COLUMNS).distinct()
