"""Tests for history decoding and failure classification against hand-computed results."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from fleetledger.functions import clock
from fleetledger.operators import history, incidents
from tests.builders import NOW, make_df, history_row, job_row, values


def encoded_history_row(instance_id, job_guid, step_id, date, time, duration, status=0):
    time_fields = {"run_date": date, "run_time": time, "run_duration": duration}
    return history_row(instance_id, job_guid, step_id, status, **time_fields)


ONE_DAY_HISTORY = [
    encoded_history_row(1, "a", 1, 20240305, 10000, 130),
    encoded_history_row(2, "a", 2, 20240305, 10130, 0),
    encoded_history_row(3, "a", 0, 20240305, 10000, 130),
    encoded_history_row(4, "b", 0, 20240305, 5, None),
    encoded_history_row(5, "c", 1, 20240305, 120000, 10),
    encoded_history_row(6, "c", 0, 20240305, 120000, 20, status=1),
    encoded_history_row(7, "d", 1, 20240305, 130000, 10),
    encoded_history_row(8, "d", 0, 20240305, 130000, 11),
    encoded_history_row(9, "e", 1, 20240305, 1000, 500),
    encoded_history_row(10, "e", 0, 20240304, 235000, 2500),
    encoded_history_row(11, "f", 0, 20240305, 0, 1),
    encoded_history_row(12, "g", 0, 20240305, 230000, 1000001),
    encoded_history_row(13, "h", 1, 20240305, 140000, 5, status=2),
]


def classify(spark, rows, minutes=1440):
    staged_df = history.stage_failures(
        make_df(spark, "run_history", rows), NOW, minutes
    )
    return incidents.classify_failures(staged_df)


def test_decodes_integer_times_and_returns_null_when_invalid(spark):
    cases = [
        (
            (20240305, 5, 130),
            (datetime(2024, 3, 5, 0, 0, 5), 90, datetime(2024, 3, 5, 0, 1, 35)),
        ),
        (
            (20240229, 99, -130),
            (datetime(2024, 2, 29, 0, 1, 39), -90, datetime(2024, 2, 29, 0, 0, 9)),
        ),
        (
            (20240310, 23000, None),
            (datetime(2024, 3, 10, 2, 30), None, datetime(2024, 3, 10, 2, 30)),
        ),
        (
            (17530101, 0, 1000001),
            (datetime(1753, 1, 1), 360001, datetime(1753, 1, 5, 4, 0, 1)),
        ),
        ((20230229, 0, 2**31 - 1), (None, 214748 * 3600 + 36 * 60 + 47, None)),
        ((17521231, 0, 0), (None, 0, None)),
        ((20240305, 235960, 0), (None, 0, None)),
        ((20240305, -1, 0), (None, 0, None)),
        ((None, 0, 0), (None, 0, None)),
    ]
    rows = [
        encoded_history_row(instance_id, "a", 0, *encoded)
        for instance_id, (encoded, _) in enumerate(cases)
    ]
    decoded_df = history.decode_history(make_df(spark, "run_history", rows + rows))
    actual = values(
        decoded_df, "instance_id", "start_time", "duration_seconds", "end_time"
    )
    assert actual == [
        (instance_id, *expected) for instance_id, (_, expected) in enumerate(cases)
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    dst_gap_time = clock.timestamp_literal(datetime(2024, 3, 10, 2, 30, 0, 1))
    result_df = spark.range(1).select(
        clock.floor_time(dst_gap_time, clock.HOUR),
        clock.ceil_time(dst_gap_time, 30 * clock.MINUTE),
        clock.floor_time(dst_gap_time, clock.WEEK),
        clock.seconds_between(
            clock.timestamp_literal(datetime(2024, 3, 10)), dst_gap_time
        ),
        clock.to_naive_timestamp(
            clock.to_zoned_timestamp(clock.floor_time(dst_gap_time, 1))
        ),
    )
    assert tuple(result_df.first()) == (
        datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 3),
        datetime(2024, 3, 4),
        9000,
        datetime(2024, 3, 10, 2, 30),
    )


def test_rejects_timezone_aware_datetimes(spark):
    with pytest.raises(ValueError, match="without a zone"):
        clock.timestamp_literal(NOW.replace(tzinfo=timezone.utc))


def test_classifies_incidents_for_one_day(spark):
    assert values(
        classify(spark, ONE_DAY_HISTORY + ONE_DAY_HISTORY),
        "instance_id",
        "failure_kind",
    ) == [
        (2, "step_caused"),
        (4, "job_only"),
        (5, "step_only"),
        (7, "step_only"),
        (8, "job_only"),
        (9, "step_only"),
        (12, "job_only"),
    ]


def test_populates_each_failure_kind_from_correct_source_row(spark):
    incidents_df = classify(spark, ONE_DAY_HISTORY).filter(
        col("instance_id").isin(2, 4, 5)
    )
    columns = [
        "incident_id",
        "job_start_time",
        "job_failure_message",
        "job_step_failure_message",
    ]
    assert values(
        incidents_df, *columns, "job_failure_step_name", "job_step_severity"
    ) == [
        (3, datetime(2024, 3, 5, 1), "message 3", "message 2", "step 2", 16),
        (4, datetime(2024, 3, 5, 0, 0, 5), "message 4", "", "", -1),
        (5, datetime(2024, 3, 5, 12), "", "message 5", "step 1", 16),
    ]


def test_matches_long_run_to_failed_step_without_lookback(spark):
    incidents_df = classify(spark, ONE_DAY_HISTORY, minutes=None).filter(
        col("job_id_guid") == "e"
    )
    assert values(incidents_df, "instance_id", "failure_kind") == [(9, "step_caused")]


def test_matches_both_job_outcomes_to_latest_tied_step(spark):
    rows = [
        history_row(1, step=2),
        history_row(2, step=2),
        history_row(3),
        history_row(4),
    ]
    assert values(classify(spark, rows), "incident_id", "instance_id") == [
        (3, 2),
        (4, 2),
    ]


def test_treats_same_guid_on_different_servers_as_distinct_jobs(spark):
    rows = [history_row(1, step=1), history_row(1, server_name="other")]
    assert values(classify(spark, rows), "failure_kind") == ["job_only", "step_only"]


def test_rejects_all_invalid_failures_that_may_be_within_lookback(spark):
    old_start = NOW - timedelta(days=5)
    rows = [
        history_row(1, run_date=20240332, step_name=None),
        history_row(2, run_date=0),
        history_row(3, "unknown", sql_severity=None),
        history_row(4, "unknown"),
        history_row(5, "unknown", start=old_start),
        history_row(6, start=old_start, run_time=-1),
        history_row(7, message=None, run_duration=None, step_name=""),
        history_row(8, "unknown", status=1),
    ]
    jobs_df = make_df(spark, "jobs", [job_row(1, "a", is_deleted=True)])
    rejected_df = history.get_rejected_failures(
        make_df(spark, "run_history", rows + rows), jobs_df, NOW, 1440
    )
    assert values(rejected_df, "instance_id", "reason") == [
        (1, "bad_time"),
        (2, "bad_time"),
        (3, "null_required"),
        (4, "unknown_job"),
    ]
