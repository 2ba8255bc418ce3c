"""Streaming failure classification that waits for step rows and their job outcome to arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest
from pyspark.sql.streaming import StreamingQuery

from fleetledger.functions.basic import is_true
from fleetledger.functions.clock import DAY, add_seconds
from fleetledger.operators.history import decode_times, filter_failed, stage_failures
from fleetledger.operators.incidents import INCIDENT_COLUMNS, classify_failures
from fleetledger.schemas import (
    FAILURES,
    JOB_KEY,
    LONG,
    RUN_HISTORY,
    STRING,
    TIME,
    build_schema,
    select_fields,
)
from fleetledger.sources.store import Store, Table
from fleetledger.streaming.history import SEEN_HISTORY
from fleetledger.streaming.stragglers import WatermarkedJob, find_unseen_late_rows
from fleetledger.streaming.watermarks import (
    DEFAULT_WATERMARK_DELAY_SECONDS,
    ArrivalClock,
)

_INCIDENT_SCHEMA = build_schema(
    FAILURES, incident_id=LONG, job_id_guid=STRING, failure_kind=STRING
)
INCIDENTS = Table("incidents", select_fields(_INCIDENT_SCHEMA, *INCIDENT_COLUMNS))
LATE_ROWS = Table("late_rows", RUN_HISTORY)
# The (job, end time) groups whose incidents have been emitted, keyed by job and deadline.
CLOSED = Table(
    "closed", build_schema(select_fields(RUN_HISTORY, *JOB_KEY), deadline=TIME)
)


class IncidentStream(WatermarkedJob):
    """Emits each incident once, ``wait_seconds`` after it occurred, and never updates it.

    Unlike the polling monitor, it gives the job outcome time to arrive before logging a step.
    Failed rows collected after the deadline go to the late rows table. Rows collected on time
    but delivered behind the watermark are classified immediately, or treated as late if their
    incident has already been emitted.
    """

    seen = SEEN_HISTORY
    appended = (INCIDENTS, LATE_ROWS, CLOSED, SEEN_HISTORY)

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        wait_seconds: int = DAY,
        disorder_seconds: int = DEFAULT_WATERMARK_DELAY_SECONDS,
    ) -> None:
        super().__init__(spark, base_dir)
        self.wait_seconds = wait_seconds
        self.clock = ArrivalClock(spark, base_dir, "collected_at", disorder_seconds)

    @property
    def incidents(self) -> DataFrame:
        """The incidents emitted so far."""
        return self.store.read(INCIDENTS)

    @property
    def late_rows(self) -> DataFrame:
        """The failed rows that arrived too late to be included in an incident."""
        return self.store.read(LATE_ROWS)

    def _transform(self, history_df: DataFrame) -> DataFrame:
        deadline = add_seconds("end_time", self.wait_seconds)
        failed_df = (
            decode_times(filter_failed(history_df))
            .filter(col("end_time").isNotNull())
            .select(*RUN_HISTORY.names, deadline.alias("deadline"))
        )
        emit_time = greatest("deadline", "collected_at")
        return self._with_bypass(
            self.clock.hold(failed_df, history_df, emit_time), failed_df, emit_time
        )

    def _outputs(
        self, emitted_df: DataFrame, unseen_late_df: DataFrame, store: Store
    ) -> Mapping[Table, DataFrame]:
        open_df = find_unseen_late_rows(unseen_late_df, store.read(CLOSED)).select(
            emitted_df.columns
        )
        ready_df = emitted_df.union(open_df)
        is_late = is_true(col("collected_at") > col("deadline"))
        return {
            INCIDENTS: classify_failures(stage_failures(ready_df.filter(~is_late))),
            CLOSED: ready_df.filter(~is_late),
            LATE_ROWS: ready_df.filter(is_late).union(unseen_late_df.subtract(open_df)),
        }

    def _flush(self, query: StreamingQuery) -> None:
        self.clock.run_out(query)
