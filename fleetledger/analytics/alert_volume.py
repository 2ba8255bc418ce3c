"""Alert volume per recipient and the effect of throttling alerts with a quiet period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    lower,
    split,
    transform,
    trim,
    when,
)

from fleetledger.functions.basic import is_true, zero_if_null
from fleetledger.functions.clock import DAY, HOUR, period_number, add_seconds
from fleetledger.operators.alerts import resolve_recipients
from fleetledger.operators.graphs import traverse_chains
from fleetledger.operators.sequences import running_min, scan, total
from fleetledger.schemas import SENT
from fleetledger.scratch import materialize


def summarize_alert_load_by_recipient(
    ledger: DataFrame, jobs: DataFrame, default_recipients: str | None = None
) -> DataFrame:
    """Count jobs and failures per recipient address, using ``''`` for jobs with no recipient."""
    raw_addresses = transform(split(lower("recipients"), ";"), lambda addr: trim(addr))
    addresses = array_remove(array_distinct(raw_addresses), "")
    ledger_counts = ledger.groupBy("job_id").agg(
        count("*").alias("ledger_rows"), count_if(~col(SENT)).alias("unsent_rows")
    )
    return (
        resolve_recipients(jobs, default_recipients)
        .join(ledger_counts, "job_id", "left")
        .withColumn("address", explode_outer(addresses))
        .groupBy(coalesce("address", lit("")).alias("address"))
        .agg(
            count("*").alias("job_count"),
            count_distinct("server_name").alias("server_count"),
            count("ledger_rows").alias("failing_jobs"),
            F.sum(zero_if_null("ledger_rows")).alias("ledger_rows"),
            F.sum(zero_if_null("unsent_rows")).alias("unsent_rows"),
        )
    )


def throttle_alerts(ledger: DataFrame, *, quiet_seconds: int = HOUR) -> DataFrame:
    """Return the rows that would alert under a per-job quiet period, with suppressed row counts.

    Whether a row alerts depends on all earlier alerts. To avoid processing each job's rows
    sequentially in one task, each failure time is linked to the one that would alert next. The
    resulting chains are traversed in parallel from every time that is guaranteed to alert.
    """
    links = materialize(_build_next_alert_links(ledger, quiet_seconds))
    alerts = links.join(
        traverse_chains(links, ["job_id"]), ["job_id", "node"], "left_semi"
    )
    numbered_alerts = scan(
        materialize(alerts),
        ["job_id"],
        ["node"],
        slice_by=period_number("node", DAY),
        earlier_alerts=total(lit(1)),
    )
    return numbered_alerts.select(
        "job_failure_id",
        "job_id",
        col("node").alias("job_failure_time"),
        (col("earlier_alerts") + 1).alias("alert_no"),
        "suppressed_rows",
    )


def _build_next_alert_links(ledger: DataFrame, quiet_seconds: int) -> DataFrame:
    """Compute the next alert and suppressed row count per job and failure time, assuming it alerts.

    Each failure time is exploded into three lookahead points on the job's timeline: one quiet
    period earlier, the time itself, and one quiet period later.
    """
    failure_times = ledger.groupBy("job_id", col("job_failure_time").alias("node")).agg(
        count("*").alias("failures"), F.min("job_failure_id").alias("job_failure_id")
    )
    is_before, is_failure, is_after = (col("side") == side for side in (-1, 0, 1))
    timeline = failure_times.withColumn("side", explode(lit([-1, 0, 1]))).withColumn(
        "at", add_seconds("node", col("side") * quiet_seconds)
    )
    with_lookahead = scan(
        timeline,
        ["job_id"],
        [desc("at"), "side"],
        slice_by=-period_number("at", DAY),
        next_time=running_min(when(is_failure, col("node"))),
        later_failures=total(when(is_failure, col("failures"))),
    )
    later_count = col("later_failures")
    suppressed_delta = when(is_failure, later_count + col("failures") - 1).when(
        is_after, -later_count
    )
    return with_lookahead.groupBy("job_id", "node", "job_failure_id").agg(
        F.max(when(is_after, col("next_time"))).alias("next"),
        bool_or(is_before & is_true(col("next_time") == col("node"))).alias("is_start"),
        F.sum(suppressed_delta).alias("suppressed_rows"),
    )
