"""Audits of the monitor's output: missed failures, duplicate records and stored state."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from fleetledger.functions.basic import zero_if_null
from fleetledger.functions.clock import (
    MINUTE,
    ceil_time,
    truncate_to_month,
    add_seconds,
)
from fleetledger.operators import history as log
from fleetledger.operators import incidents
from fleetledger.operators.alerts import explode_message_failures
from fleetledger.operators.joins import lookup_join
from fleetledger.operators.sequences import first_per_key
from fleetledger.schemas import HISTORY_KEY, JOB_KEY, SENT
from fleetledger.scratch import materialize
from fleetledger.sources.compaction import CompactionResult


def reconcile_ledger(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return retained history rows whose ledger row count differs from the expected count."""
    expected = incidents.classify_failures(log.stage_failures(history))
    tagged_keys = expected.select(
        *HISTORY_KEY, lit(True).alias("is_expected")
    ).unionByName(ledger.select(*HISTORY_KEY, lit(False).alias("is_expected")))
    mismatches = (
        tagged_keys.groupBy(HISTORY_KEY)
        .agg(
            count_if("is_expected").alias("expected_rows"),
            count_if(~col("is_expected")).alias("logged_rows"),
        )
        .filter(col("expected_rows") != col("logged_rows"))
    )
    mismatch_type = (
        when(col("logged_rows") == 0, "missing")
        .when(col("expected_rows") == 0, "unexpected")
        .otherwise("count_differs")
    )
    # Deduplicate after the join, when few rows remain, rather than across the full history.
    retained = lookup_join(
        history.select(*HISTORY_KEY, "job_id_guid"), mismatches, HISTORY_KEY
    )
    return retained.distinct().withColumn("verdict", mismatch_type)


def find_lookback_misses(
    history: DataFrame,
    *,
    poll_minutes: Sequence[int] = (60, 720, 1440),
    lookback_minutes: int = log.DEFAULT_LOOKBACK_MINUTES,
) -> DataFrame:
    """Count failed rows outside their first poll's lookback window, per server and poll interval.

    A miss is classified as ``long`` if it would occur even with no collection delay, and as
    ``late`` otherwise. Each interval must divide evenly into a day.
    """
    columns = [*HISTORY_KEY, "run_date", "run_time", "run_duration", "collected_at"]
    failures = log.decode_times(log.filter_failed(history).select(columns).distinct())

    def is_outside_lookback(arrival_col: str, interval: int) -> Column:
        first_poll = ceil_time(arrival_col, interval * MINUTE)
        return col("start_time") <= add_seconds(first_poll, -lookback_minutes * MINUTE)

    def count_misses(interval: int) -> Column:
        is_missed = is_outside_lookback("collected_at", interval)
        is_long = is_outside_lookback("end_time", interval)
        return struct(
            lit(interval).alias("poll_minutes"),
            count("*").alias("failed_rows"),
            count_if(is_missed).alias("missed_rows"),
            count_if(is_missed & is_long).alias("missed_long"),
        )

    return (
        failures.filter(col("start_time").isNotNull())
        .groupBy("server_name")
        .agg(array(*map(count_misses, poll_minutes)).alias("tallies"))
        .select("server_name", inline("tallies"))
        .withColumn("missed_late", col("missed_rows") - col("missed_long"))
    )


def pair_split_incidents(history: DataFrame, *, max_skew_seconds: int = 5) -> DataFrame:
    """Match each job-only incident to the nearest step-only incident, its likely cause.

    A job has at most one step-only incident per second, so exploding the possible time offsets
    allows an equi-join with at most one match per offset.
    """
    unpaired = materialize(
        incidents.classify_failures(log.stage_failures(history))
        .filter(~incidents.is_kind(incidents.STEP_CAUSED))
        .select(
            *incidents.CORRELATION_KEY,
            "instance_id",
            "job_failure_step_name",
            "failure_kind",
        )
    )
    offsets = [
        offset for offset in range(-max_skew_seconds, max_skew_seconds + 1) if offset
    ]
    shifted_outcomes = (
        unpaired.filter(incidents.is_kind(incidents.JOB_ONLY))
        .select(
            *JOB_KEY,
            col("instance_id").alias("outcome_instance_id"),
            col("job_failure_time").alias("outcome_time"),
            explode(lit(offsets)).alias("skew_seconds"),
        )
        .withColumn(
            "job_failure_time", add_seconds("outcome_time", -col("skew_seconds"))
        )
    )
    steps = unpaired.filter(incidents.is_kind(incidents.STEP_ONLY)).select(
        *incidents.CORRELATION_KEY,
        col("instance_id").alias("step_instance_id"),
        "job_failure_step_name",
    )
    outcome_key = ["server_name", "outcome_instance_id"]
    nearest_then_earliest = [F.abs("skew_seconds"), desc("skew_seconds")]
    pairs = lookup_join(shifted_outcomes, steps, incidents.CORRELATION_KEY)
    return first_per_key(pairs, outcome_key, nearest_then_earliest).select(
        *outcome_key,
        "job_id_guid",
        "step_instance_id",
        "outcome_time",
        "skew_seconds",
        "job_failure_step_name",
    )


def summarize_state_by_server(
    jobs: DataFrame, ledger: DataFrame, outbox: DataFrame
) -> DataFrame:
    """Count jobs, ledger rows and alerts per server to detect missing or duplicate output."""
    summary = jobs.groupBy("server_name").agg(
        count("*").alias("job_count"), count_if("is_deleted").alias("deleted_jobs")
    )
    ledger_counts = ledger.groupBy("server_name").agg(
        count("*").alias("ledger_rows"), count_if(~col(SENT)).alias("unsent_rows")
    )
    message_counts = outbox.groupBy("server_name").agg(count("*").alias("messages"))
    mailed_counts = (
        explode_message_failures(outbox)
        .groupBy("server_name")
        .agg(
            count("*").alias("mailed_rows"),
            count_distinct("job_failure_id").alias("distinct_mailed_rows"),
        )
    )
    for counts in (ledger_counts, message_counts, mailed_counts):
        summary = summary.join(counts, "server_name", "left")
    return summary.fillna(0)


def summarize_incidents_by_job(jobs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return every job with its incident counts by kind and its first and last failure times."""
    kinds = list(incidents.FAILURE_KINDS)
    incident_stats = ledger.groupBy("job_id").agg(
        *[count_if(incidents.is_kind(kind)).alias(kind) for kind in kinds],
        F.min("job_failure_time").alias("first_failure_time"),
        F.max("job_failure_time").alias("last_failure_time"),
    )
    job_cols = [*JOB_KEY, "job_id", "job_name", "job_category_name"]
    return (
        jobs.join(incident_stats, "job_id", "left")
        .fillna(0, kinds)
        .select(*job_cols, *kinds, "first_failure_time", "last_failure_time")
    )


def summarize_ledger_by_month(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Return monthly counts and failure ID ranges for the live ledger and the archive."""
    live = live.withColumns(
        {"store": lit("live"), "failure_month": truncate_to_month("job_failure_time")}
    )
    return (
        live.unionByName(archive.withColumn("store", lit("archive")))
        .groupBy("store", "failure_month")
        .agg(
            count("*").alias("ledger_rows"),
            count_if(~col(SENT)).alias("unsent_rows"),
            count_distinct("job_id").alias("job_count"),
            F.min("job_failure_id").alias("min_failure_id"),
            F.max("job_failure_id").alias("max_failure_id"),
        )
    )


def classify_alert_deliveries(ledger_before: DataFrame, outbox: DataFrame) -> DataFrame:
    """Label each ledger row ``already_sent``, ``mailed`` or ``unrouted`` for an alert run."""
    mailed = explode_message_failures(outbox).select("job_failure_id", "recipients")
    delivery_status = (
        when(col(SENT), "already_sent")
        .when(col("recipients").isNotNull(), "mailed")
        .otherwise("unrouted")
    )
    return ledger_before.join(mailed, "job_failure_id", "left").select(
        "job_failure_id",
        "server_name",
        "job_id",
        delivery_status.alias("delivery"),
        "recipients",
    )


def summarize_compaction_by_server(results: Sequence[CompactionResult]) -> DataFrame:
    """Count each server's rows in the compacted tables and how many of its rows changed."""
    metrics = {
        "history_rows": ("run_history", lit(1)),
        "ledger_rows": ("ledger", lit(1)),
        "unsent_rows": ("ledger", ~col(SENT)),
        "messages": ("outbox", lit(1)),
        "mailed_rows": ("outbox", size("job_failure_ids")),
        "plan_count": ("plan_revisions", lit(1)),
    }
    metric_dfs = []
    for result in results:
        metric_cols = [
            (expr if table == result.table.name else lit(0)).cast("long").alias(name)
            for name, (table, expr) in metrics.items()
        ]
        metric_dfs.append(result.after.select("server_name", *metric_cols))
        metric_dfs.append(result.differences().select("server_name", "changed_rows"))
    return (
        functools.reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
        )
        .groupBy("server_name")
        .agg(
            *[
                zero_if_null(F.sum(name)).alias(name)
                for name in (*metrics, "changed_rows")
            ]
        )
        .withColumn(
            "files_before", lit(sum(r.files_before for r in results)).cast("long")
        )
        .withColumn(
            "files_after", lit(sum(r.files_after for r in results)).cast("long")
        )
    )
