"""Tests for the physical plan properties required to run at scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from fleetledger import FleetTables
from fleetledger.operators import history
from fleetledger.operators.joins import lookup_join
from fleetledger.plans import backups, failure_reports, job_reports, monitoring
from fleetledger.sources.history_store import HistoryStore
from tests.builders import NOW, make_df, history_row, job_row, values, write_tables


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "5000")


def test_classification_scans_history_once_with_predicate_pushdown(spark, small_fleet):
    plan = executed_plan(monitoring.recent_incidents(spark, small_fleet))
    assert plan.count("FileScan") == 1
    assert (
        "EqualTo(run_status,0)" in plan
        and "GreaterThanOrEqual(run_date,20240130)" in plan
    )


def test_lookback_prunes_older_date_partitions(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    rows = [
        history_row(1),
        history_row(2, start=NOW - timedelta(days=5)),
        history_row(3, run_date=0),
    ]
    store.load(make_df(spark, "run_history", rows))
    (old_file,) = tmp_path.glob("run_history/*/run_date=20240301/*.parquet")
    # Corrupt the file so that any scan that opens it fails.
    old_file.write_bytes(b"not parquet")

    jobs_df = make_df(spark, "jobs", [job_row(1, "a")])
    assert values(history.stage_failures(store.rows, NOW, 1440), "instance_id") == [1]
    assert values(
        history.get_rejected_failures(store.rows, jobs_df, NOW, 1440), "instance_id"
    ) == [3]


def test_poll_reads_messages_only_for_recent_dates_and_new_rejects(spark, tmp_path):
    dates = {1: 20240305, 2: 20240101, 3: 20230231, 4: 0, 5: None}
    rows = [
        history_row(instance_id, "unknown", run_date=date)
        for instance_id, date in dates.items()
    ]
    tables = FleetTables(spark, write_tables(tmp_path, run_history=rows))
    quarantined_df = make_df(spark, "run_history", [rows[3]])
    rejected_df = history.get_rejected_failures(
        tables.run_history, tables.jobs, NOW, 1440, quarantined_df
    )
    assert values(rejected_df, "instance_id") == [1, 3, 5]
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*), ReadSchema: .*message", executed_plan(rejected_df)
    )
    invalid_date_filter = "Or(EqualTo(run_date,20230231),IsNull(run_date))"
    assert (
        f"Or(GreaterThanOrEqual(run_date,20240305),{invalid_date_filter})"
        in pushed_filters
    )


def test_poll_does_not_broadcast_jobs_or_incidents(
    spark, small_fleet, configure, written_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert not monitoring.monitor_failures(spark, small_fleet).isEmpty()
    assert not monitoring.build_alerts(spark, small_fleet).isEmpty()
    join_keys = re.findall(r"BroadcastHashJoin \[(.*?)\]", "".join(written_plans))
    assert join_keys and not [
        key for key in join_keys if re.search("job_id|instance_id", key)
    ]


def test_backup_reports_prune_unused_columns(spark, small_fleet):
    plan = executed_plan(backups.restore_readiness(spark, small_fleet))
    assert (
        max(
            schema.count(":")
            for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        )
        == 6
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_fleet):
    plan = executed_plan(failure_reports.top_failing_steps(spark, small_fleet))
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, configure, how
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(0, 60_000, 1, 8).select(
        skewed_key.alias("key"), xxhash64("id").alias("value")
    )
    joined_df = lookup_join(
        df, df.groupBy("key").count().filter("count > 1"), ["key"], how
    )
    totals_df = joined_df.groupBy("key").agg(F.sum(F.hash(*joined_df.columns)))
    assert "skew=true" in executed_plan(totals_df)


@pytest.mark.parametrize(
    "job",
    [
        monitoring.render_failure_rows,
        monitoring.pending_alert_backlog,
        backups.relocate_backup_files,
        job_reports.reconstruct_job_runs,
        job_reports.job_reliability_scorecard,
        failure_reports.co_failing_job_pairs,
        failure_reports.failures_during_backups,
        failure_reports.failures_with_catalog_as_of,
    ],
)
def test_plan_avoids_broadcast_single_partition_cartesian_product_and_python_udfs(
    spark, small_fleet, job
):
    plan = executed_plan(job(spark, small_fleet))
    assert not re.search("Broadcast|SinglePartition|Cartesian|Python", plan)
