"""Maintain the job dimension from a stream of full catalog snapshots."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, desc, row_number

from fleetledger import schemas
from fleetledger.operators.catalog import SNAPSHOT_TO_DIMENSION, enrich_category
from fleetledger.operators.joins import lookup_join
from fleetledger.operators.sequences import assign_keys, first_per_key
from fleetledger.schemas import JOB_KEY, TIME, build_schema, select_fields
from fleetledger.scratch import materialize
from fleetledger.sources.store import Store, Table
from fleetledger.streaming.jobs import SideTable, StreamJob, resolve_side_table

_SNAPSHOT_DIMENSION_COLUMNS = list(SNAPSHOT_TO_DIMENSION.values())

# Each job's attributes as of the snapshot taken at ``applied_at``.
TRACKED_JOBS = Table(
    "jobs",
    build_schema(
        select_fields(schemas.JOBS, *JOB_KEY, "job_id", *_SNAPSHOT_DIMENSION_COLUMNS),
        applied_at=TIME,
    ),
)
JOB_OBSERVATIONS = Table(
    "sightings", build_schema(select_fields(schemas.JOBS, *JOB_KEY), snapshot_at=TIME)
)


class CatalogSyncStream(StreamJob):
    """Maintains the job dimension as if each server's snapshots were applied chronologically.

    Rather than replaying snapshots, each job takes its values from the earliest snapshot with its
    latest modified time, and is soft-deleted if it is missing from any later snapshot of its
    server. Neither rule depends on arrival order or micro-batch boundaries.
    """

    appended = (JOB_OBSERVATIONS,)

    def __init__(self, spark: SparkSession, root: str, categories: SideTable) -> None:
        super().__init__(spark, root)
        self.categories = categories

    @property
    def jobs(self) -> DataFrame:
        """The job dimension, with the timestamp of each job's source snapshot."""
        store = self.store
        tracked_df = store.read(TRACKED_JOBS)
        observations_df = store.read(JOB_OBSERVATIONS).distinct()
        recency_window = Window.partitionBy("server_name").orderBy(desc("applied_at"))
        snapshot_counts_df = (
            observations_df.select(
                "server_name", col("snapshot_at").alias("applied_at")
            )
            .distinct()
            .withColumn("snapshots_since", row_number().over(recency_window))
        )
        observation_counts_df = (
            lookup_join(
                observations_df, tracked_df.select(*JOB_KEY, "applied_at"), JOB_KEY
            )
            .groupBy(JOB_KEY)
            .agg(count_if(col("snapshot_at") >= col("applied_at")).alias("sightings"))
        )
        is_deleted = col("sightings") < col("snapshots_since")
        return (
            lookup_join(
                tracked_df.join(observation_counts_df, JOB_KEY),
                snapshot_counts_df,
                ["server_name", "applied_at"],
            )
            .withColumns(
                {
                    "is_enabled": col("is_enabled") & ~is_deleted,
                    "is_deleted": is_deleted,
                }
            )
            .select(
                *JOB_KEY,
                "job_id",
                *_SNAPSHOT_DIMENSION_COLUMNS,
                "is_deleted",
                "applied_at",
            )
        )

    def _apply(
        self, batch_df: DataFrame, store: Store, marks: Mapping[str, int]
    ) -> None:
        existing_df = store.read(TRACKED_JOBS)
        columns = [*JOB_KEY, *_SNAPSHOT_DIMENSION_COLUMNS, "applied_at"]
        incoming_df = enrich_category(
            batch_df, resolve_side_table(self.categories)
        ).withColumnsRenamed({**SNAPSHOT_TO_DIMENSION, "snapshot_at": "applied_at"})
        precedence = [desc("job_last_modified_datetime"), "applied_at"]
        latest_df = first_per_key(
            existing_df.select(columns).union(incoming_df.select(columns)),
            JOB_KEY,
            precedence,
        )
        merged_df = materialize(
            latest_df.join(existing_df.select(*JOB_KEY, "job_id"), JOB_KEY, "left")
        )
        is_new = col("job_id").isNull()
        inserts_df = assign_keys(
            merged_df.filter(is_new).drop("job_id"), existing_df, "job_id", JOB_KEY
        )
        store.publish(
            append={JOB_OBSERVATIONS: batch_df},
            replace={TRACKED_JOBS: merged_df.filter(~is_new).unionByName(inserts_df)},
            marks=marks,
        )
