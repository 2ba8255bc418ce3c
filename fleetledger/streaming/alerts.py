"""Aggregate a stream of ledger rows into at most one digest per job and hour."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from fleetledger.functions.clock import (
    HOUR,
    floor_time,
    period_start_time,
    period_number,
)
from fleetledger.operators.alerts import (
    AlertPolicy,
    hourly_digests,
    get_failure_ids_to_acknowledge,
)
from fleetledger.operators.ledger import filter_pending
from fleetledger.schemas import LONG, STRING, TIME, build_schema
from fleetledger.sources.store import Store, Table
from fleetledger.streaming.jobs import SideTable, resolve_side_table
from fleetledger.streaming.stragglers import WatermarkedJob, find_unseen_late_rows
from fleetledger.streaming.watermarks import (
    DEFAULT_WATERMARK_DELAY_SECONDS,
    ArrivalClock,
)

OUTBOX = Table(
    "outbox",
    build_schema(
        job_id=LONG,
        hour_start=TIME,
        recipients=STRING,
        subject=STRING,
        failure_count=LONG,
        job_failure_ids=ArrayType(LONG),
        rows_html=STRING,
    ),
)
FOLLOW_UPS = Table("follow_ups", OUTBOX.schema)
ACKNOWLEDGED = Table("acknowledged", build_schema(job_failure_id=LONG))
SEEN_FAILURES = Table("seen", build_schema(job_failure_id=LONG))


class HourlyAlertStream(WatermarkedJob):
    """Emits each job's hourly digest once the watermark passes the end of the hour.

    A row's arrival time is its ``logged_at``, falling back to its failure time. Late rows trigger
    an immediate alert: as the hour's digest if none exists yet, and otherwise as a follow-up.
    The mail sender should consume both tables.
    """

    seen = SEEN_FAILURES
    appended = (OUTBOX, FOLLOW_UPS, ACKNOWLEDGED, SEEN_FAILURES)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        jobs: SideTable,
        policy: AlertPolicy = AlertPolicy(),
        disorder_seconds: int = DEFAULT_WATERMARK_DELAY_SECONDS,
    ) -> None:
        super().__init__(spark, root)
        self.jobs, self.policy = jobs, policy
        self.clock = ArrivalClock(spark, root, "arrived_at", disorder_seconds)

    @property
    def outbox(self) -> DataFrame:
        """The digests written so far."""
        return self.store.read(OUTBOX)

    @property
    def follow_ups(self) -> DataFrame:
        """Digests of late rows that arrived after the digest for their job and hour was written."""
        return self.store.read(FOLLOW_UPS)

    @property
    def acknowledged(self) -> DataFrame:
        """The IDs of the ledger rows acknowledged as sent."""
        return self.store.read(ACKNOWLEDGED)

    def _transform(self, ledger_df: DataFrame) -> DataFrame:
        end_of_hour = period_start_time(
            period_number("job_failure_time", HOUR) + 1, HOUR
        )
        time_columns = [
            name
            for name in ("logged_at", "job_failure_time")
            if name in ledger_df.columns
        ]
        arrivals_df = ledger_df.withColumn("arrived_at", coalesce(*time_columns))
        pending_df = filter_pending(ledger_df)
        on_time_df = self.clock.hold(pending_df, arrivals_df, end_of_hour)
        return self._with_bypass(on_time_df, pending_df, end_of_hour)

    def _outputs(
        self, on_time_df: DataFrame, late_df: DataFrame, store: Store
    ) -> Mapping[Table, DataFrame]:
        jobs_df = resolve_side_table(self.jobs)
        late_with_hour_df = late_df.withColumn(
            "hour_start", floor_time("job_failure_time", HOUR)
        )
        digest_keys_df = store.read(OUTBOX).select("job_id", "hour_start")
        late_without_digest_df = find_unseen_late_rows(
            late_with_hour_df, digest_keys_df
        ).select(on_time_df.columns)
        return {
            OUTBOX: hourly_digests(
                on_time_df.union(late_without_digest_df), jobs_df, self.policy
            ),
            FOLLOW_UPS: hourly_digests(
                late_df.subtract(late_without_digest_df), jobs_df, self.policy
            ),
            ACKNOWLEDGED: get_failure_ids_to_acknowledge(
                on_time_df.union(late_df), jobs_df, self.policy
            ),
        }

    def _flush(self, query: StreamingQuery) -> None:
        self.clock.run_out(query)
