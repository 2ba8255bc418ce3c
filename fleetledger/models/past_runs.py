"""Point-in-time aggregates and time-based train/test splits for job runs."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, posexplode, when

from fleetledger.functions.clock import timestamp_literal
from fleetledger.operators.sequences import MergeableAggregate, scan
from fleetledger.schemas import JOB_KEY


def with_past_run_aggregates(
    runs: DataFrame, **aggregates: MergeableAggregate
) -> DataFrame:
    """Add aggregates over the job's runs that ended strictly before the current run started.

    Aggregates may reference ``at``, the time a run ended. A run with a negative duration is treated
    as ending at its start time, so its result never leaks into its own aggregates.
    """
    event_times = array("start_time", greatest("start_time", "end_time"))
    events = runs.select("*", posexplode(event_times).alias("phase", "at"))
    is_end_event = col("phase") == 1
    end_event_aggregates = {
        name: replace(agg, value=when(is_end_event, agg.value))
        for name, agg in aggregates.items()
    }
    with_aggregates = scan(
        events, JOB_KEY, ["at", "phase", "instance_id"], **end_event_aggregates
    )
    return with_aggregates.filter(~is_end_event).drop("phase", "at")


def split_at(runs: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split into training runs that end before ``cutoff`` and test runs that start at or after it."""
    is_complete = greatest("start_time", "end_time") < timestamp_literal(cutoff)
    return runs.filter(is_complete), runs.filter(
        col("start_time") >= timestamp_literal(cutoff)
    )
