"""Track each job's health, emitting an event only when it goes down or recovers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, struct, when

from fleetledger.analytics.reliability import assign_streak_ids
from fleetledger.functions.basic import is_true, zero_if_null
from fleetledger.functions.packed import FAILED, SUCCEEDED
from fleetledger.operators.history import has_status, is_outcome
from fleetledger.operators.joins import lookup_join
from fleetledger.operators.sequences import first_per_key, top_per_key
from fleetledger.schemas import (
    HISTORY_KEY,
    INT,
    JOB_KEY,
    LONG,
    RUN_HISTORY,
    STRING,
    build_schema,
    select_fields,
)
from fleetledger.scratch import materialize
from fleetledger.sources.store import Store, Table
from fleetledger.streaming.history import SEEN_HISTORY
from fleetledger.streaming.jobs import StreamJob
from fleetledger.streaming.stragglers import find_unseen_late_rows

_ORDER_COLUMNS = ["collected_at", "instance_id"]
_OUTCOME_SCHEMA = select_fields(
    RUN_HISTORY, "server_name", "instance_id", "job_id_guid", "collected_at"
)

EVENTS = Table(
    "events", build_schema(_OUTCOME_SCHEMA, new_state=STRING, failed_runs=LONG)
)
# Each job's latest outcome and its current count of consecutive failures.
STREAKS = Table("streaks", build_schema(_OUTCOME_SCHEMA, failed_runs=LONG))
LATE_OUTCOMES = Table("late_rows", build_schema(_OUTCOME_SCHEMA, run_status=INT))


class JobHealthStream(StreamJob):
    """Marks a job ``down`` after ``threshold`` consecutive failures and ``up`` on its next success.

    State is stored in a table because a per-key stateful function would have to sort all rows of
    the busiest job in a single task.
    """

    appended = (EVENTS, LATE_OUTCOMES, SEEN_HISTORY)

    def __init__(self, spark: SparkSession, root: str, threshold: int = 3) -> None:
        super().__init__(spark, root)
        self.threshold = threshold

    @property
    def events(self) -> DataFrame:
        """The state transitions so far, each with the outcome that triggered it."""
        return self.store.read(EVENTS)

    @property
    def late_rows(self) -> DataFrame:
        """Outcomes excluded from streaks because a later outcome of the same job arrived first."""
        return self.store.read(LATE_OUTCOMES)

    def _transform(self, history_df: DataFrame) -> DataFrame:
        outcomes_df = history_df.filter(is_outcome() & has_status(FAILED, SUCCEEDED))
        return outcomes_df.select(*_OUTCOME_SCHEMA.names, "run_status")

    def _apply(
        self, batch_df: DataFrame, store: Store, marks: Mapping[str, int]
    ) -> None:
        state_df = store.read(STREAKS)
        state_lookup_df = state_df.select(
            *JOB_KEY, struct(*_ORDER_COLUMNS).alias("seen_up_to"), "failed_runs"
        )
        outcomes_df = lookup_join(batch_df.distinct(), state_lookup_df, JOB_KEY, "left")
        is_late = is_true(struct(*_ORDER_COLUMNS) <= col("seen_up_to"))
        late_df = find_unseen_late_rows(
            outcomes_df.filter(is_late), store.read(SEEN_HISTORY)
        )
        runs_df = materialize(
            _assign_streaks(outcomes_df.filter(~is_late).drop("seen_up_to"))
        )
        streaks_df = (
            runs_df.groupBy(*JOB_KEY, "streak")
            .agg(
                F.max(struct(*_ORDER_COLUMNS, "run_status")).alias("last"),
                (F.max("carried") + count_if(has_status(FAILED))).alias("failed_runs"),
            )
            .select(*JOB_KEY, "last.*", "failed_runs")
        )
        down_events_df = (
            top_per_key(
                runs_df.filter(has_status(FAILED)),
                [*JOB_KEY, "streak"],
                _ORDER_COLUMNS,
                self.threshold,
                "n",
            )
            .withColumn("failed_runs", col("carried") + col("n"))
            .filter(col("failed_runs") == self.threshold)
            .withColumn("new_state", lit("down"))
        )
        up_events_df = streaks_df.filter(
            has_status(SUCCEEDED) & (col("failed_runs") >= self.threshold)
        ).withColumn("new_state", lit("up"))
        events_df = down_events_df.select(EVENTS.schema.names).union(
            up_events_df.select(EVENTS.schema.names)
        )

        consecutive_failures = when(has_status(FAILED), col("failed_runs")).otherwise(0)
        state_updates_df = streaks_df.withColumn(
            "failed_runs", consecutive_failures
        ).select(STREAKS.schema.names)
        new_state_df = first_per_key(
            state_df.union(state_updates_df),
            JOB_KEY,
            [desc(name) for name in _ORDER_COLUMNS],
        )
        appends = {
            EVENTS: events_df,
            LATE_OUTCOMES: late_df,
            SEEN_HISTORY: batch_df.select(HISTORY_KEY),
        }
        store.publish(append=appends, replace={STREAKS: new_state_df}, marks=marks)


def _assign_streaks(outcomes_df: DataFrame) -> DataFrame:
    """Add a ``streak`` ID and ``carried``, that streak's failure count from previous batches."""
    prior_failures = zero_if_null(when(col("streak") == 0, col("failed_runs")))
    return (
        assign_streak_ids(outcomes_df, _ORDER_COLUMNS)
        .withColumn("carried", prior_failures)
        .drop("failed_runs")
    )
