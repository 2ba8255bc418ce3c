"""Shared streaming infrastructure: file source, exactly-once output and graceful shutdown."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetledger import schemas
from fleetledger.scratch import materialize, scratch_scope
from fleetledger.sources.compaction import CompactionResult, compact
from fleetledger.sources.store import Store, Table
from fleetledger.sources.tables import lowercase_guids

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# A static table used by a streaming job. A DataFrame's file listing is fixed at creation, so
# long-running queries should be given a callable that reloads the table.
SideTable = DataFrame | Callable[[], DataFrame]


def resolve_side_table(table: SideTable) -> DataFrame:
    """Return the side table as a DataFrame, reloading it if it is a callable."""
    return table if isinstance(table, DataFrame) else table()


def read_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of the named fleet table.

    Ledger rows also include ``logged_at``, which is null unless a monitor wrote it.
    """
    schema = schemas.TABLES[table_name]
    if table_name == "failures":
        schema = schemas.build_schema(schema, logged_at=schemas.TIME)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return lowercase_guids(reader.parquet(path))


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``base_dir``.

    Each micro-batch ID is committed together with its output, so replayed batches are skipped.
    """

    #: Append-only tables; each batch adds a directory to them.
    appended: Sequence[Table] = ()

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.folder = base_dir

    @property
    def store(self) -> Store:
        """The latest snapshot of the job's tables."""
        return Store(self.spark, self.folder)

    def start(
        self,
        *streams: DataFrame,
        state_partitions: int | None = None,
        **trigger: str | bool,
    ) -> StreamingQuery:
        """Start or resume the query with the given ``trigger``, e.g. ``availableNow=True``.

        The number of state partitions is fixed permanently on the first start. It is taken from
        ``state_partitions`` and defaults to the session's number of shuffle partitions.
        """
        writer = self._transform(*streams).writeStream.foreachBatch(self._on_batch)
        writer = writer.option("checkpointLocation", f"{self.folder}/_checkpoint")
        if trigger:
            writer = writer.trigger(**trigger)
        # The query copies the session config on start, so the setting can be restored afterwards.
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        self.spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY, state_partitions or original_partitions
        )
        try:
            return writer.start()
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)

    def finish(self, query: StreamingQuery) -> None:
        """End the stream: process available input, flush buffered rows and stop the query."""
        try:
            query.processAllAvailable()
            self._flush(query)
        finally:
            query.stop()

    def compact(self) -> list[CompactionResult]:
        """Compact the append-only tables. The query must be stopped."""
        store = self.store
        return compact(store, {table: store.read(table) for table in self.appended})

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    @abstractmethod
    def _apply(
        self, batch_df: DataFrame, store: Store, marks: Mapping[str, int]
    ) -> None:
        """Process a non-empty micro-batch and commit its output together with ``marks``."""

    def _flush(self, query: StreamingQuery) -> None:
        """Emit any rows still waiting for more input. A no-op by default."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            # Every batch, even a replay, must be consumed exactly once for its state to commit.
            # It is read back in the job's own session, where adaptive execution is available.
            materialized_df = materialize(batch_df, self.spark, compression="zstd")
            store = self.store
            is_replay = store.mark("batch") == batch_id
            if not is_replay and not materialized_df.isEmpty():
                self._apply(materialized_df, store, {"batch": batch_id})
