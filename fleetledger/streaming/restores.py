"""Incremental restore plan updates from separate streams of backup headers and file lists."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from fleetledger import schemas
from fleetledger.functions.commands import Quoting
from fleetledger.operators import restore
from fleetledger.operators.copies import deduplicate
from fleetledger.operators.joins import lookup_join
from fleetledger.operators.sequences import first_per_key
from fleetledger.schemas import BACKUP_KEY, LONG, STRING, build_schema, select_fields
from fleetledger.scratch import materialize
from fleetledger.sources.compaction import CompactionResult, compact
from fleetledger.sources.store import Store, Table
from fleetledger.streaming.jobs import SideTable, StreamJob, resolve_side_table

# Union of header rows and file rows; columns specific to the other row type are null.
MANIFESTS = Table(
    "manifests",
    build_schema(
        select_fields(schemas.BACKUP_HEADERS, *restore.HEADER_COLUMNS),
        select_fields(schemas.BACKUP_FILES, "file_id", "logical_name", "file_type"),
    ),
)
# Full plan history. The latest revision per backup wins; a null database name is a tombstone.
PLAN_REVISIONS = Table(
    "plan_revisions",
    build_schema(
        server_name=STRING,
        backup_path=STRING,
        database_name=STRING,
        restore_command=STRING,
        revision=LONG,
    ),
)


class RestorePlanStream(StreamJob):
    """Rebuilds the restore plans of the backups affected by each batch.

    Start it with a header stream and a file stream. Each batch appends revisions without
    rewriting other plans, so write volume scales with the batch rather than the plan table.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        servers: SideTable,
        quoting: Quoting = Quoting.QUOTED,
    ) -> None:
        super().__init__(spark, base_dir)
        self.servers, self.quoting = servers, quoting

    @property
    def plans(self) -> DataFrame:
        """The current plan for each restorable backup."""
        return _current_revisions(self.store).drop("revision")

    def compact(self) -> list[CompactionResult]:
        """Compact the tables, retaining only the current plans. The query must be stopped."""
        store = self.store
        dfs_by_table = {
            PLAN_REVISIONS: _current_revisions(store),
            MANIFESTS: store.read(MANIFESTS),
        }
        return compact(store, dfs_by_table)

    def _transform(self, headers_df: DataFrame, files_df: DataFrame) -> DataFrame:
        return headers_df.select(restore.HEADER_COLUMNS).unionByName(
            files_df.select(restore.FILE_COLUMNS), allowMissingColumns=True
        )

    def _apply(
        self, batch_df: DataFrame, store: Store, marks: Mapping[str, int]
    ) -> None:
        affected_keys_df = batch_df.select(BACKUP_KEY).distinct()
        existing_df = lookup_join(
            store.read(MANIFESTS), affected_keys_df, BACKUP_KEY, "left_semi"
        )
        # Partition by backup key here to avoid shuffling the long command strings later.
        manifests_df = deduplicate(
            materialize(existing_df, compression="zstd").unionByName(batch_df),
            BACKUP_KEY,
        )
        is_file = col("file_id").isNotNull()
        relocated_df = restore.relocate_files(
            manifests_df.filter(is_file), resolve_side_table(self.servers)
        )
        revisions_df = restore.render_restore_commands(
            restore.pick_backup_header(manifests_df.filter(~is_file)),
            restore.collect_move_clauses(relocated_df, self.quoting),
            self.quoting,
        ).withColumn("revision", lit(store.version))
        store.publish(
            append={MANIFESTS: batch_df, PLAN_REVISIONS: revisions_df}, marks=marks
        )


def _current_revisions(store: Store) -> DataFrame:
    latest_df = first_per_key(
        store.read(PLAN_REVISIONS), BACKUP_KEY, [desc("revision")]
    )
    return restore.filter_restorable(latest_df)
