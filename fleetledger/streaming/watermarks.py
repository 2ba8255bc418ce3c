"""Watermarks bounded by arrival time to guard against unreliable event timestamps."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from fleetledger.functions.clock import MINUTE, to_zoned_timestamp, timestamp_literal

EVENT_TIME = "event_time"

# How far out of arrival order a row can be before it is considered late.
DEFAULT_WATERMARK_DELAY_SECONDS = 15 * MINUTE

# Epoch seconds far beyond the year 9999, the upper limit of scheduler dates.
_MAX_TIMESTAMP = 10**12


class ArrivalClock:
    """Tracks the progress of a stream ordered by ``arrival_time``.

    A standard watermark trails the maximum event time, so one row from a server whose clock runs
    ahead would make all other rows late. Spark uses the minimum of a query's watermarks, so a
    second one is defined on arrival time. An idle source can advance both with heartbeats.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        arrival_time: Column | str,
        disorder_seconds: int = DEFAULT_WATERMARK_DELAY_SECONDS,
    ) -> None:
        self._spark = spark
        self._heartbeats = f"{base_dir}/heartbeats"
        self._arrival = arrival_time
        self._disorder_seconds = disorder_seconds

    def heartbeat(self, now: datetime) -> None:
        """Signal that the query has consumed all rows with an arrival time before ``now``."""
        self._beat(to_zoned_timestamp(timestamp_literal(now)))

    def run_out(self, query: StreamingQuery) -> None:
        """Signal the permanent end of input and block until all buffered state is emitted."""
        self._beat(timestamp_seconds(lit(_MAX_TIMESTAMP)))
        query.processAllAvailable()

    def watermark(
        self,
        df: DataFrame,
        source_df: DataFrame,
        event_time: Column | str,
        delay_seconds: int = 0,
    ) -> DataFrame:
        """Add a watermarked ``event_time`` column to ``df``, which derives from ``source_df``."""
        delay = f"{delay_seconds + self._disorder_seconds} seconds"
        heartbeats_df = self._spark.readStream.schema(
            f"{EVENT_TIME} TIMESTAMP"
        ).parquet(f"{self._heartbeats}/*")
        progress_df = source_df.select(
            to_zoned_timestamp(self._arrival).alias(EVENT_TIME)
        ).unionByName(heartbeats_df)
        events_df = df.withColumns(
            {EVENT_TIME: to_zoned_timestamp(event_time), "is_event": lit(True)}
        )
        # Progress rows are dropped after advancing the watermark. The filter references the
        # event time column to prevent predicate pushdown below the watermark.
        pushdown_barrier = col(EVENT_TIME).isNull()
        watermarked_df = events_df.unionByName(
            progress_df, allowMissingColumns=True
        ).withWatermark(EVENT_TIME, delay)
        arrival_watermark_df = progress_df.withWatermark(EVENT_TIME, delay).filter(
            pushdown_barrier
        )
        return (
            watermarked_df.filter(col("is_event") | pushdown_barrier)
            .drop("is_event")
            .unionByName(arrival_watermark_df, allowMissingColumns=True)
        )

    def hold(self, df: DataFrame, source_df: DataFrame, emit_time: Column) -> DataFrame:
        """Buffer and deduplicate rows, emitting each once the watermark passes its ``emit_time``.

        Rows with the same time are emitted in the same batch, so downstream batch operators see
        complete groups. State is keyed by row rather than by group to avoid skew from large groups.
        """
        buffered_df = (
            self.watermark(df, source_df, emit_time)
            .groupBy(EVENT_TIME, *df.columns)
            .count()
        )
        return buffered_df.select(df.columns)

    def _beat(self, timestamp: Column) -> None:
        heartbeat_df = self._spark.range(1, numPartitions=1).select(
            timestamp.alias(EVENT_TIME)
        )
        heartbeat_df.write.parquet(f"{self._heartbeats}/{uuid.uuid4().hex}")
