"""Detect days on which a server's metrics deviate from its own baseline.

Each metric is scored against the server's median and median absolute deviation (MAD), so outlier
days do not distort the baseline.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    date_diff,
    explode,
    expm1,
    greatest,
    lead,
    least,
    lit,
    log1p,
    median,
    sequence,
    sqrt,
    struct,
    when,
)

from fleetledger.analytics.backup_sets import set_catalog
from fleetledger.functions.basic import zero_if_null
from fleetledger.functions.packed import FAILED, RETRIED, SUCCEEDED
from fleetledger.operators.history import decode_times, has_status, is_outcome, is_step
from fleetledger.schemas import HISTORY_KEY

COUNT_METRICS = [
    "runs",
    "failed_runs",
    "failed_steps",
    "retried_steps",
    "distinct_errors",
    "backup_sets",
]
SIZE_METRICS = ["typical_seconds", "backup_bytes"]

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Lower bound on a metric's scale: the square root of a count varies by about this much by chance.
_MIN_SCALE = 0.5


def detect_anomalies(
    history: DataFrame,
    headers: DataFrame,
    as_of: datetime,
    *,
    max_silent_days: int = 31,
    min_days: int = 7,
    threshold: float = 4.0,
) -> DataFrame:
    """Return the metrics and ``anomaly_score`` for each server and day.

    The score is the largest absolute robust z-score across the metrics, and ``main_signal`` names
    that metric. Servers with fewer than ``min_days`` baseline days are never flagged.

    Days on or after the ``as_of`` date are incomplete: they are excluded from the baseline, and
    only upward deviations count. Inactive days are included with zero counts, unless the gap
    exceeds ``max_silent_days``, which indicates an out-of-service server or an erroneous date.
    """
    daily = _compute_daily_metrics(history, headers, as_of, max_silent_days)
    is_complete = col("day") < as_of.date()
    metrics = [*COUNT_METRICS, *SIZE_METRICS]
    # Square root and log transforms stabilise the variance across large and small servers.
    transformed = {name: sqrt(name) for name in COUNT_METRICS} | {
        name: log1p(name) for name in SIZE_METRICS
    }
    server_window = Window.partitionBy("server_name")

    def baseline_median(value: Column) -> Column:
        return median(when(is_complete, value)).over(server_window)

    def robust_z_score(name: str) -> Column:
        scale = _MAD_TO_SIGMA * baseline_median(F.abs(f"{name}_off"))
        return col(f"{name}_off") / greatest(scale, lit(_MIN_SCALE))

    def score_metric(name: str) -> Column:
        z_score = col(f"{name}_off")
        deviation = zero_if_null(when(is_complete | (z_score > 0), z_score))
        signal = concat(lit(name), when(deviation < 0, " low").otherwise(" high"))
        return struct(F.abs(deviation).alias("score"), signal.alias("signal"))

    top_metric = greatest(*map(score_metric, metrics))
    return (
        daily.withColumns(
            {
                f"{name}_off": value - baseline_median(value)
                for name, value in transformed.items()
            }
        )
        .withColumns({f"{name}_off": robust_z_score(name) for name in metrics})
        .select(
            "server_name",
            "day",
            *metrics,
            count_if(is_complete).over(server_window).alias("baseline_days"),
            top_metric["score"].alias("anomaly_score"),
            when(top_metric["score"] > 0, top_metric["signal"]).alias("main_signal"),
        )
        .withColumn(
            "is_anomaly",
            (col("baseline_days") >= min_days) & (col("anomaly_score") >= threshold),
        )
    )


def _compute_daily_metrics(
    history: DataFrame, headers: DataFrame, as_of: datetime, max_silent_days: int
) -> DataFrame:
    """Aggregate metrics per server and day, filling gaps of up to ``max_silent_days``."""
    columns = [
        "step_id",
        "run_status",
        "sql_message_id",
        "run_date",
        "run_time",
        "run_duration",
    ]
    is_valid_success = (
        is_outcome() & has_status(SUCCEEDED) & (col("duration_seconds") >= 0)
    )
    error_id = when(
        has_status(FAILED) & (col("sql_message_id") > 0), col("sql_message_id")
    )
    run_metrics = (
        decode_times(history.select(*HISTORY_KEY, *columns).distinct())
        .withColumn("day", col("start_time").cast("date"))
        .dropna(subset="day")
        .groupBy("server_name", "day")
        .agg(
            count_if(is_outcome()).alias("runs"),
            count_if(is_outcome() & has_status(FAILED)).alias("failed_runs"),
            count_if(is_step() & has_status(FAILED)).alias("failed_steps"),
            count_if(is_step() & has_status(RETRIED)).alias("retried_steps"),
            count_distinct(error_id).alias("distinct_errors"),
            expm1(avg(when(is_valid_success, log1p("duration_seconds")))).alias(
                "typical_seconds"
            ),
        )
    )
    backup_metrics = (
        set_catalog(headers, "source_server")
        .withColumn("day", col("backup_finish_date").cast("date"))
        .dropna(subset="day")
        .groupBy(coalesce("source_server", "server_name").alias("server_name"), "day")
        .agg(
            count("*").alias("backup_sets"),
            F.sum("backup_size").cast("double").alias("backup_bytes"),
        )
    )
    next_active_day = lead("day").over(Window.partitionBy("server_name").orderBy("day"))
    gap_days = date_diff(least(next_active_day, lit(as_of.date())), "day") - 1
    is_active = col("covered_day") == col("day")
    return (
        run_metrics.join(backup_metrics, ["server_name", "day"], "full")
        .withColumn(
            "silent_days",
            zero_if_null(when(gap_days.between(0, max_silent_days), gap_days)),
        )
        .withColumn(
            "covered_day", explode(sequence("day", date_add("day", "silent_days")))
        )
        .select(
            "server_name",
            col("covered_day").alias("day"),
            *[
                zero_if_null(when(is_active, col(name))).alias(name)
                for name in COUNT_METRICS
            ],
            *[when(is_active, col(name)).alias(name) for name in SIZE_METRICS],
        )
    )
