"""Hourly scheduler load metrics for each server."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from fleetledger.functions.basic import zero_if_null, int_divide
from fleetledger.functions.clock import HOUR, period_start_time, period_number
from fleetledger.operators.history import get_job_runs


def compute_server_hourly_load(history: DataFrame) -> DataFrame:
    """Compute active runs, busy seconds and peak concurrency per server and active hour.

    Uses a sweep line over start and end events, so each run adds two events regardless of duration.
    """
    server_window = Window.partitionBy("server_name").orderBy("hour")
    event_hours = _compute_hourly_load_deltas(history).withColumns(
        {
            "at_end": F.sum("net_change").over(server_window),
            "next_hour": lead("hour").over(server_window),
        }
    )
    # If runs are still active at the end of an hour, forward-fill until the next hour with events.
    last_hour = when(col("at_end") > 0, col("next_hour") - 1).otherwise(col("hour"))
    filled_hours = event_hours.withColumn(
        "covered_hour", explode(sequence("hour", last_hour))
    )

    runs_at_start = col("at_end") - col("net_change")
    runs_at_end = col("at_end")

    def select_metric(event_value: Column, fill_value: Column) -> Column:
        return when(col("covered_hour") == col("hour"), event_value).otherwise(
            fill_value
        )

    return filled_hours.select(
        "server_name",
        period_start_time("covered_hour", HOUR).alias("hour_start"),
        select_metric(runs_at_start + col("extra_runs"), runs_at_end).alias(
            "active_runs"
        ),
        select_metric(
            runs_at_start * HOUR + col("extra_seconds"), runs_at_end * HOUR
        ).alias("busy_seconds"),
        select_metric(runs_at_start + col("extra_at_peak"), runs_at_end).alias(
            "peak_concurrency"
        ),
    ).filter(col("active_runs") > 0)


def _compute_hourly_load_deltas(history: DataFrame) -> DataFrame:
    """Compute load relative to the carried-over runs for each hour with a start or end event."""
    events = array(
        struct(period_number("start_time", 1).alias("second"), lit(1).alias("change")),
        struct(period_number("end_time", 1).alias("second"), lit(-1).alias("change")),
    )
    deltas_by_second = (
        get_job_runs(history)
        .filter(col("duration_seconds") > 0)
        .select("server_name", inline(events))
        .groupBy("server_name", "second")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
        .withColumn("hour", int_divide("second", HOUR))
    )
    hour_window = Window.partitionBy("server_name", "hour").orderBy("second")
    offset = col("second") % HOUR
    # A run ending exactly on the hour boundary is carried over but is not active in that hour.
    ended_at_boundary = F.sum(when(offset == 0, col("starts") - col("change")))
    level_before_first_event = when(F.min(offset) > 0, 0)
    return (
        deltas_by_second.withColumn("level", F.sum("change").over(hour_window))
        .groupBy("server_name", "hour")
        .agg(
            F.sum("change").alias("net_change"),
            (F.sum("starts") - zero_if_null(ended_at_boundary)).alias("extra_runs"),
            F.sum(col("change") * (HOUR - offset)).alias("extra_seconds"),
            greatest(F.max("level"), level_before_first_event).alias("extra_at_peak"),
        )
    )
