"""Streaming jobs that deduplicate run history and compute failure rates."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when, window
from pyspark.sql.streaming import StreamingQuery

from fleetledger.functions.basic import is_true
from fleetledger.functions.clock import (
    DAY,
    to_zoned_timestamp,
    to_naive_timestamp,
    timestamp_literal,
    add_seconds,
)
from fleetledger.functions.packed import FAILED, SUCCEEDED
from fleetledger.operators.history import decode_times, has_status, is_outcome
from fleetledger.schemas import (
    DOUBLE,
    HISTORY_KEY,
    LONG,
    RUN_HISTORY,
    STRING,
    TIME,
    build_schema,
    select_fields,
)
from fleetledger.sources.store import Store, Table
from fleetledger.streaming.stragglers import WatermarkedJob
from fleetledger.streaming.watermarks import (
    DEFAULT_WATERMARK_DELAY_SECONDS,
    EVENT_TIME,
    ArrivalClock,
)

SEEN_HISTORY = Table("seen", select_fields(RUN_HISTORY, *HISTORY_KEY))
DEDUPLICATED_HISTORY = Table("history", RUN_HISTORY)
PERIODS = Table(
    "periods",
    build_schema(
        server_name=STRING,
        period_start=TIME,
        run_count=LONG,
        failed_runs=LONG,
        failure_rate=DOUBLE,
    ),
)
LATE_RUNS = Table(
    "late_runs",
    build_schema(
        select_fields(RUN_HISTORY, *HISTORY_KEY, "run_status", "collected_at"),
        end_time=TIME,
    ),
)


class DedupHistoryStream(WatermarkedJob):
    """Ingests each history row exactly once, regardless of arrival order.

    A key is evicted from streaming state ``memory_seconds`` after its ``collected_at``. Older rows
    are deduplicated against the stored keys instead. The scheduler's own dates are not used, so
    rows with invalid dates are still ingested.
    """

    seen = SEEN_HISTORY
    appended = (DEDUPLICATED_HISTORY, SEEN_HISTORY)

    def __init__(
        self, spark: SparkSession, root: str, memory_seconds: int = DAY
    ) -> None:
        super().__init__(spark, root)
        self.memory_seconds = memory_seconds

    @property
    def rows(self) -> DataFrame:
        """The deduplicated rows ingested so far."""
        return self.store.read(DEDUPLICATED_HISTORY)

    def _transform(self, history_df: DataFrame) -> DataFrame:
        deduplicated_df = (
            history_df.withColumn(EVENT_TIME, to_zoned_timestamp("collected_at"))
            .withWatermark(EVENT_TIME, f"{self.memory_seconds} seconds")
            .dropDuplicatesWithinWatermark(HISTORY_KEY)
        )
        return self._with_bypass(
            deduplicated_df.drop(EVENT_TIME), history_df, "collected_at"
        )

    def _outputs(
        self, on_time_df: DataFrame, late_df: DataFrame, store: Store
    ) -> Mapping[Table, DataFrame]:
        return {DEDUPLICATED_HISTORY: on_time_df.union(late_df)}


class FailureRateStream(WatermarkedJob):
    """Computes each server's failure rate over sliding windows with at least one failure.

    A window is emitted once the watermark passes its end. Runs collected more than
    ``wait_seconds`` after they ended, or that arrive too far out of order, are stored as late rows.
    """

    seen = SEEN_HISTORY
    appended = (PERIODS, LATE_RUNS, SEEN_HISTORY)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: str = "1 hour",
        slide: str = "15 minutes",
        wait_seconds: int = DAY,
        disorder_seconds: int = DEFAULT_WATERMARK_DELAY_SECONDS,
    ) -> None:
        super().__init__(spark, root)
        self.period = period
        self.slide = slide
        self.wait_seconds = wait_seconds
        self.clock = ArrivalClock(spark, root, "collected_at", disorder_seconds)

    @property
    def rows(self) -> DataFrame:
        """The windowed failure rates written so far."""
        return self.store.read(PERIODS)

    @property
    def late_rows(self) -> DataFrame:
        """The runs that arrived too late to be included in a window."""
        return self.store.read(LATE_RUNS)

    def _transform(self, history_df: DataFrame) -> DataFrame:
        runs_df = (
            decode_times(
                history_df.filter(is_outcome() & has_status(FAILED, SUCCEEDED))
            )
            .filter(col("end_time").isNotNull())
            .select(LATE_RUNS.schema.names)
        )
        is_on_time = is_true(
            col("collected_at") <= add_seconds("end_time", self.wait_seconds)
        )
        failure_rates_df = (
            self.clock.watermark(
                runs_df.filter(is_on_time), history_df, "end_time", self.wait_seconds
            )
            # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle.
            .groupBy(*HISTORY_KEY, "run_status", window(EVENT_TIME, "1 second"))
            .count()
            .groupBy("server_name", window("window", self.period, self.slide))
            .agg(
                count("*").alias("run_count"),
                count_if(has_status(FAILED)).alias("failed_runs"),
            )
            .filter(col("failed_runs") > 0)
            .withColumn("period_start", to_naive_timestamp("window.start"))
            .withColumn("failure_rate", col("failed_runs") / col("run_count"))
        )
        deadline = when(is_on_time, add_seconds("end_time", 1)).otherwise(
            timestamp_literal(datetime.min)
        )
        return self._with_bypass(
            failure_rates_df.select(PERIODS.schema.names), runs_df, deadline
        )

    def _outputs(
        self, on_time_df: DataFrame, late_df: DataFrame, store: Store
    ) -> Mapping[Table, DataFrame]:
        return {PERIODS: on_time_df, LATE_RUNS: late_df}

    def _flush(self, query: StreamingQuery) -> None:
        self.clock.run_out(query)
