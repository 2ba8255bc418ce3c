"""Edge-case tests for reports and individual transformations, with hand-computed results."""

from datetime import timedelta

from fleetledger.analytics import alert_volume, load, trends
from fleetledger.operators import history, incidents, restore
from tests.builders import (
    NOW,
    failure_row,
    file_row,
    make_df,
    header_row,
    history_row,
    server_row,
    values,
)


def at(seconds):
    return NOW + timedelta(seconds=seconds)


def test_splits_outcomes_from_steps_and_selects_last_failed_step_per_second(spark):
    step_ids = {1: 0, 2: 1, 3: 2, 4: 2, 5: 1, 6: -1}
    rows = [
        history_row(instance_id, step=step_id)
        for instance_id, step_id in step_ids.items()
    ]
    rows += [history_row(7, step=1, seconds=1), history_row(8, step=9, status=1)]
    staged_df = history.stage_failures(make_df(spark, "run_history", rows))
    assert [
        values(df, "instance_id") for df in incidents.split_outcomes_steps(staged_df)
    ] == [[1], [2, 3, 4, 5, 7]]
    assert values(incidents.get_last_failed_step(staged_df), "instance_id") == [4, 7]


def test_manifest_keeps_backups_without_files_and_drops_orphaned_files(spark):
    headers = [header_row("/bare"), header_row("/listed"), header_row("/unnamed", None)]
    files = [
        file_row(path, 1, "main")
        for path in ("/listed", "/listed", "/unnamed", "/orphan")
    ]
    manifest_df = restore.join_backup_manifest(
        make_df(spark, "backup_headers", headers),
        make_df(spark, "backup_files", [*files, file_row("/listed", 2, "log", "L")]),
        make_df(spark, "servers", [server_row(log=None)]),
    )
    assert values(manifest_df, "backup_path", "file_id", "target_path") == [
        ("/bare", None, None),
        ("/listed", 1, "/data/main.mdf"),
        ("/listed", 2, None),
    ]


def test_throttle_window_lasts_one_hour_from_alert_and_is_not_extended(spark):
    offsets = [0, 0, 3599, 3600, 5000, 7199, 7200]
    rows = [failure_row(n, at=at(offset)) for n, offset in enumerate(offsets, start=1)]
    alerts_df = alert_volume.throttle_alerts(
        make_df(spark, "failures", [*rows, failure_row(9, 2)])
    )
    assert values(alerts_df, "job_failure_id", "alert_no", "suppressed_rows") == [
        (1, 1, 2),
        (4, 2, 2),
        (7, 3, 0),
        (9, 1, 0),
    ]


def test_hourly_load_treats_run_end_as_exclusive(spark):
    runs = [(1800, 1800), (3600, 600), (4200, 600), (3000, 7800), (5000, 0), (5000, -5)]
    rows = [
        history_row(n, start=at(start), seconds=duration)
        for n, (start, duration) in enumerate(runs)
    ]
    hourly_load_df = load.compute_server_hourly_load(
        make_df(spark, "run_history", rows + rows)
    )
    assert values(hourly_load_df, *hourly_load_df.columns[1:]) == [
        (at(0), 2, 2400, 2),
        (at(3600), 3, 4800, 2),
        (at(7200), 1, 3600, 1),
    ]


def test_burst_allows_30_minute_gap_and_requires_two_jobs(spark):
    failures = [
        (2, 0, 7),
        (1, 0, 5),
        (1, 1800, 0),
        (1, 3600, 0),
        (2, 5401, 9),
        (2, 5402, 9),
    ]
    failures += [(1, 9000, -1), (3, 9000, 0)]
    rows = [
        failure_row(failure_id, job_id, at(offset), job_step_message_id=error_number)
        for failure_id, (job_id, offset, error_number) in enumerate(failures)
    ]
    bursts_df = trends.detect_failure_bursts(make_df(spark, "failures", rows))
    assert values(bursts_df, *bursts_df.columns[1:]) == [
        (at(0), at(3600), 4, 2, 2, 5),
        (at(9000), at(9000), 2, 2, 1, None),
    ]


def test_job_with_two_server_names_is_counted_once(spark):
    ledger_df = make_df(
        spark, "failures", [failure_row(1), failure_row(2, server_name="renamed")]
    )
    assert values(
        trends.summarize_error_signatures(ledger_df, NOW), "job_count", "server_count"
    ) == [(1, 2)]
