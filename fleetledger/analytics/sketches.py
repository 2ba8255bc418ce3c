"""Approximate aggregates with documented error bounds, computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    date_add,
    explode,
    grouping_id,
    inline,
    lit,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from fleetledger.functions.messages import signature
from fleetledger.functions.packed import FAILED, RETRIED, SUCCEEDED
from fleetledger.operators.history import has_status, is_step, get_job_runs
from fleetledger.operators.joins import lookup_join
from fleetledger.schemas import HISTORY_KEY, JOB_KEY

PERCENTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
TRAILING_DAYS = {"jobs_1_day": 1, "jobs_7_days": 7, "jobs_30_days": 30}


def compute_duration_percentiles(
    history: DataFrame, jobs: DataFrame, *, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate duration percentiles of successful runs, per job category and fleet-wide.

    Each value is an observed duration, with a rank error of about ``1 / accuracy``.
    """
    runs = get_job_runs(history, SUCCEEDED).filter(col("duration_seconds") >= 0)
    categories = jobs.select(*JOB_KEY, "job_category_name")
    runs_with_category = lookup_join(runs, categories, JOB_KEY, "left").fillna(
        "", ["job_category_name"]
    )
    summaries = runs_with_category.rollup("job_category_name").agg(
        when(grouping_id() == 0, "category").otherwise("fleet").alias("scope"),
        count("*").alias("run_count"),
        F.max("duration_seconds").alias("max_seconds"),
        percentile_approx(
            "duration_seconds", list(PERCENTILES.values()), accuracy
        ).alias("at"),
    )
    return summaries.select(
        "scope",
        coalesce("job_category_name", lit("")).alias("job_category_name"),
        "run_count",
        "max_seconds",
        *[col("at")[index].alias(name) for index, name in enumerate(PERCENTILES)],
    )


def build_daily_job_sketches(ledger: DataFrame, *, log2_size: int = 14) -> DataFrame:
    """Build one theta sketch of failing jobs per day, which can be merged over any longer period.

    By default a sketch is at most 128 KiB and exact up to 16,384 jobs, with about 0.8 percent error
    beyond that. It depends only on the set of jobs, not on row order or duplicates.
    """
    return ledger.groupBy(
        col("job_failure_time").cast("date").alias("failure_date")
    ).agg(
        count("*").alias("ledger_rows"),
        theta_sketch_agg("job_id", log2_size).alias("sketch"),
    )


def estimate_distinct_failing_jobs(
    sketches: DataFrame, *, log2_size: int = 14
) -> DataFrame:
    """Estimate distinct failing jobs over the trailing 1, 7 and 30 days for each sketch date."""
    day_offsets = sequence(lit(0), lit(max(TRAILING_DAYS.values()) - 1))
    estimates = [
        theta_sketch_estimate(
            theta_union_agg(when(col("age") < days, col("sketch")), log2_size)
        ).alias(name)
        for name, days in TRAILING_DAYS.items()
    ]
    return (
        sketches.withColumn("age", explode(day_offsets))
        .groupBy(date_add("failure_date", "age").alias("failure_date"))
        .agg(
            F.max(when(col("age") == 0, col("ledger_rows"))).alias("ledger_rows"),
            *estimates,
        )
        .filter(col("ledger_rows").isNotNull())
    )


def find_frequent_errors(history: DataFrame, *, min_share: float = 0.01) -> DataFrame:
    """Find the most frequent error signatures among failed and retried steps.

    Every signature with at least ``min_share`` of the rows is reported, and none with under half
    of that. A frequent-items sketch with ``n`` counters has an error below ``4 / n`` of the rows,
    which is ``min_share / 8`` here. The filter threshold is midway between the two bounds.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(32 / min_share)
    error_steps = history.filter(
        is_step() & has_status(FAILED, RETRIED) & (col("message") != "")
    )
    signatures = error_steps.select(
        *HISTORY_KEY, signature("message").alias("signature")
    ).distinct()
    sketch = call_function(
        "approx_top_k", col("signature"), lit(top_k), lit(max_items_tracked)
    )
    return (
        signatures.agg(sketch.alias("top"), count("*").alias("total_rows"))
        .select(inline("top").alias("signature", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= col("total_rows") * 0.75 * min_share)
    )
