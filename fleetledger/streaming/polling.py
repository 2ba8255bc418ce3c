"""Streaming monitor that produces the same ledger as scheduled polling."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fleetledger.functions.clock import timestamp_literal
from fleetledger.monitor import LANDED_HISTORY, Monitor
from fleetledger.operators.alerts import AlertPolicy
from fleetledger.operators.history import (
    DEFAULT_LOOKBACK_MINUTES,
    deduplicate_and_partition_by_date,
    build_run_date_filter,
)
from fleetledger.schemas import HISTORY_KEY
from fleetledger.sources.compaction import CompactionResult
from fleetledger.sources.store import Store
from fleetledger.sources.tables import FleetTables
from fleetledger.streaming.jobs import StreamJob


class MonitorStream(StreamJob):
    """Ingests run history and runs a monitor cycle each time the stream passes a poll time.

    Polls are driven by ``collected_at`` rather than wall-clock time, and each sees exactly the
    rows collected up to its poll time. The ledger is therefore independent of batch sizes,
    delays and restarts. ``catalog`` is reloaded for every poll.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        catalog: FleetTables,
        first_poll: datetime,
        interval: timedelta,
        last_poll: datetime | None = None,
        minutes: int = DEFAULT_LOOKBACK_MINUTES,
        policy: AlertPolicy = AlertPolicy(),
    ) -> None:
        if interval <= timedelta(0):
            raise ValueError("The polling interval must be positive")
        super().__init__(spark, base_dir)
        self.catalog = catalog
        self.minutes = minutes
        self.policy = policy
        self.first_poll = first_poll
        self.interval = interval
        self.last_poll = last_poll

    @property
    def monitor(self) -> Monitor:
        """The monitor, loaded with its latest state."""
        return Monitor(self.spark, self.folder)

    @property
    def landed(self) -> DataFrame:
        """All run history ingested so far."""
        return self.store.read(LANDED_HISTORY)

    def compact(self) -> list[CompactionResult]:
        """Compact the landed history and the monitor's tables. The query must be stopped."""
        return self.monitor.compact()

    def _apply(
        self, batch_df: DataFrame, store: Store, marks: Mapping[str, int]
    ) -> None:
        batch_min, batch_max = batch_df.agg(
            F.min("collected_at"), F.max("collected_at")
        ).first()
        high_water_mark = self._marked_time("collected_up_to")
        new_df = batch_df
        # Duplicates share a collected_at, so deduplicate against only the overlapping time range.
        if high_water_mark and batch_min <= high_water_mark:
            overlap_filter = build_run_date_filter(batch_df) & (
                col("collected_at") >= timestamp_literal(batch_min)
            )
            overlap_df = store.read(LANDED_HISTORY).filter(overlap_filter)
            new_df = new_df.join(overlap_df, HISTORY_KEY, "left_anti")
        progress = {
            "collected_up_to": max(batch_max, high_water_mark or batch_max).isoformat()
        }
        store.publish(
            append={LANDED_HISTORY: deduplicate_and_partition_by_date(new_df)},
            marks={**marks, **progress},
            arranged=True,
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._on_batch(batch_df, batch_id)
        # More rows may arrive with the latest timestamp, so defer a poll at exactly that time.
        if high_water_mark := self._marked_time("collected_up_to"):
            self._poll_until(high_water_mark - timedelta.resolution)

    def _flush(self, query: StreamingQuery) -> None:
        if end_time := self.last_poll or self._marked_time("collected_up_to"):
            self._poll_until(end_time)

    def _poll_until(self, end_time: datetime) -> None:
        previous_poll = self._marked_time("polled_at")
        poll_time = previous_poll + self.interval if previous_poll else self.first_poll
        while poll_time <= min(end_time, self.last_poll or end_time):
            monitor = self.monitor
            visible_df = self.landed.filter(
                col("collected_at") <= timestamp_literal(poll_time)
            )
            snapshot_df = self.catalog.job_snapshot
            categories_df = self.catalog.job_categories
            monitor.run_cycle(
                snapshot_df,
                categories_df,
                visible_df,
                poll_time,
                self.minutes,
                self.policy,
            )
            monitor.store.publish(marks={"polled_at": poll_time.isoformat()})
            poll_time += self.interval

    def _marked_time(self, name: str) -> datetime | None:
        mark = self.store.mark(name)
        return datetime.fromisoformat(mark) if mark else None
