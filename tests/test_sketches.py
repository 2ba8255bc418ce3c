"""Tests that sketch estimates match exact results within their stated error bounds."""

import bisect
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, date_add, lit

from fleetledger.analytics import sketches
from fleetledger.plans import failure_reports, job_reports, sql
from tests.builders import make_df, history_row, values
from tests.comparing import connect_duckdb


@pytest.fixture(params=["medium_fleet", "awkward_fleet"])
def fleet(request):
    return request.getfixturevalue(request.param)


def fetch_sql_rows(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql.expand_placeholders(query)).fetchall()


def assert_heavy_hitters(estimates, exact_counts):
    total = exact_counts.total()
    assert {row.total_rows for row in estimates} == {total}
    assert {row.signature for row in estimates} >= {
        s for s, n in exact_counts.items() if n >= total / 100
    }
    for row in estimates:
        assert exact_counts[row.signature] >= total / 200
        assert abs(row.estimated_rows - exact_counts[row.signature]) <= total / 200


def test_duration_percentiles(spark, fleet):
    groups = defaultdict(list)
    for category, seconds in fetch_sql_rows(
        fleet,
        """SELECT coalesce(job_category_name, ''), duration_seconds
        FROM {{runs}} r LEFT JOIN {{stored_jobs}} j USING (server_name, job_id_guid)
        WHERE run_status = 1 AND duration_seconds >= 0 ORDER BY duration_seconds""",
    ):
        groups["category", category].append(seconds)
        groups["fleet", ""].append(seconds)
    estimates = job_reports.approx_duration_percentiles(spark, fleet).collect()
    assert sorted((row.scope, row.job_category_name) for row in estimates) == sorted(
        groups
    )
    for row in estimates:
        durations = groups[row.scope, row.job_category_name]
        assert (row.run_count, row.max_seconds) == (len(durations), durations[-1])
        for name, quantile in sketches.PERCENTILES.items():
            assert row[name] in durations
            assert (
                bisect.bisect_left(durations, row[name]) / len(durations)
                <= quantile + 0.005
            )
            assert (
                bisect.bisect_right(durations, row[name]) / len(durations)
                >= quantile - 0.005
            )


def test_distinct_job_counts_are_exact_within_sketch_capacity(spark, fleet):
    failures = fetch_sql_rows(
        fleet, "SELECT job_failure_time::DATE, job_id FROM failures"
    )
    daily_counts = Counter(day for day, _ in failures)
    expected = [
        (
            day,
            row_count,
            *(
                len(
                    {
                        job_id
                        for failure_date, job_id in failures
                        if 0 <= (day - failure_date).days < n
                    }
                )
                for n in (1, 7, 30)
            ),
        )
        for day, row_count in sorted(daily_counts.items())
    ]
    result_df = failure_reports.approx_distinct_failing_jobs(spark, fleet)
    assert values(result_df, *result_df.columns) == expected


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    first_day = date(2024, 1, 1)
    day = date_add(lit(first_day), (col("id") % 3).cast("int"))
    ledger_df = spark.range(300_000).select(
        day.alias("job_failure_time"), col("id").alias("job_id")
    )

    def collect_estimates(df):
        result_df = sketches.estimate_distinct_failing_jobs(
            sketches.build_daily_job_sketches(df)
        )
        return values(result_df, "failure_date", "jobs_1_day", "jobs_7_days")

    estimates = collect_estimates(ledger_df)
    assert estimates == collect_estimates(ledger_df.union(ledger_df).repartition(5))
    assert estimates == [
        (
            first_day + timedelta(n),
            pytest.approx(1e5, rel=0.05),
            pytest.approx(1e5 * (n + 1), rel=0.05),
        )
        for n in range(3)
    ]


def test_frequent_errors(spark, fleet):
    steps = fetch_sql_rows(
        fleet,
        """SELECT DISTINCT server_name, instance_id, message FROM run_history
        WHERE step_id > 0 AND run_status IN (0, 2) AND message <> ''""",
    )
    first_lines = [re.split("[\r\n]", message)[0] for _, _, message in steps]
    counts = Counter(
        re.sub("[0-9]+", "#", re.sub("'[^']*'", "?", line)) for line in first_lines
    )
    assert_heavy_hitters(
        failure_reports.approx_frequent_errors(spark, fleet).collect(), counts
    )


def test_frequent_errors_with_more_signatures_than_counters(spark):
    rare_messages = [
        "".join(chr(97 + int(digit)) for digit in str(n)) for n in range(17_701)
    ]
    counts = Counter(rare_messages) + Counter(
        {"flood": 2000, "just enough": 200, "too few": 99}
    )
    rows = [
        history_row(n, step=1, message=text) for n, text in enumerate(counts.elements())
    ]
    assert_heavy_hitters(
        sketches.find_frequent_errors(make_df(spark, "run_history", rows)).collect(),
        counts,
    )
