"""Tests for the monitor's persisted state: idempotency, crash recovery and maintenance."""

from datetime import timedelta

import pytest

from fleetledger import AlertPolicy, FleetTables, Monitor
from fleetledger.monitor import Stage
from fleetledger.operators.constraints import ConstraintViolation
from fleetledger.operators.routes import ROUTE_EDITS, ROUTES
from fleetledger.plans import monitoring
from fleetledger.schemas import SENT
from fleetledger.sources.filesystem import FileSystem
from tests.builders import (
    LONG_AGO,
    NOW,
    failure_row,
    make_df,
    history_row,
    job_row,
    snapshot_row,
    values,
    write_tables,
)

OPS_ALERT_POLICY = AlertPolicy("ops@x.example")
LATER = NOW + timedelta(hours=1)


@pytest.fixture
def tables(spark, tmp_path):
    """Build tables: job a has a route and an unsent failure, b no route, c is new, z is unknown."""
    data_dir = write_tables(
        tmp_path / "tables",
        jobs=[job_row(1, "A", job_alert_send_email="a@x.example"), job_row(5, "b")],
        job_snapshot=[snapshot_row("a"), snapshot_row("B"), snapshot_row("c")],
        failures=[
            failure_row(3),
            failure_row(9, at=LONG_AGO, instance_id=4, **{SENT: True}),
        ],
        run_history=[
            history_row(1, "b"),
            history_row(2, "C"),
            history_row(3, "z"),
            history_row(4),
        ],
    )
    return FleetTables(spark, data_dir)


@pytest.fixture
def reopen(tables, tmp_path):
    """Return a factory that opens the monitor from its state directory, simulating a restart."""
    return lambda: Monitor.taking_over(tables, str(tmp_path / "state"))


def run_monitor_cycle(monitor, tables, as_of=NOW, stop_after=None):
    inputs = (tables.job_snapshot, tables.job_categories, tables.run_history)
    monitor.run_cycle(*inputs, as_of, policy=OPS_ALERT_POLICY, stop_after=stop_after)


def assert_state_after_one_cycle(monitor):
    assert values(monitor.ledger, "job_failure_id", "job_id", SENT) == [
        (3, 1, True),
        (9, 1, True),
        (10, 5, True),
        (11, 6, True),
    ]
    assert values(monitor.outbox, "job_failure_ids") == [[3], [10], [11]]
    assert values(monitor.quarantine, "instance_id", "reason") == [(3, "unknown_job")]


def test_sync_updates_only_newer_jobs_and_preserves_ids_and_routes(spark, tmp_path):
    soft_deleted = {"is_enabled": False, "is_deleted": True}
    data_dir = write_tables(
        tmp_path,
        job_categories=[
            {"server_name": "srv", "category_id": 1, "category_name": "Loads"}
        ],
        jobs=[
            job_row(1, "newer", job_alert_send_email="a@x.example"),
            job_row(2, "same"),
            job_row(3, "absent"),
            job_row(4, "back", **soft_deleted),
            job_row(7, "revived", **soft_deleted),
        ],
        job_snapshot=[
            snapshot_row("NEWER", job_name="renamed", date_modified=NOW, category_id=1),
            snapshot_row("same", job_name="renamed"),
            snapshot_row("back"),
            snapshot_row("revived", date_modified=NOW),
            snapshot_row("unseen", category_id=2),
        ],
    )
    columns = [
        "job_id",
        "job_name",
        "job_category_name",
        "job_alert_send_email",
        "is_deleted",
    ]
    for _ in range(2):
        synced_df = monitoring.sync_job_catalog(
            spark, data_dir, state_dir=str(tmp_path / "state")
        )
        assert values(synced_df, *columns) == [
            (1, "renamed", "Loads", "a@x.example", False),
            (2, "job same", "", None, False),
            (3, "job absent", "", None, True),
            (4, "job back", "", None, True),
            (7, "job revived", "", None, False),
            (8, "job unseen", "", None, False),
        ]
    assert len(list(tmp_path.glob("state/jobs/*"))) == 1


def test_reruns_are_idempotent_and_replay_writes_no_files(tables, reopen, tmp_path):
    run_monitor_cycle(reopen(), tables)
    paths_before = sorted(tmp_path.rglob("*"))
    run_monitor_cycle(reopen(), tables)
    assert sorted(tmp_path.rglob("*")) == paths_before
    run_monitor_cycle(reopen(), tables, LATER)
    assert_state_after_one_cycle(reopen())


def test_alerts_are_not_duplicated_after_interrupted_cycle(tables, reopen):
    run_monitor_cycle(reopen(), tables, stop_after=Stage.OUTBOX)
    assert values(reopen().ledger, SENT) == [False, False, False, True]
    run_monitor_cycle(reopen(), tables, LATER)
    assert_state_after_one_cycle(reopen())


def test_cycle_recovers_from_crash_before_each_commit(tables, reopen, monkeypatch):
    original_create_text = FileSystem.create_text
    attempted_paths = set()

    def fail_first_attempt(fs, path, text):
        if path not in attempted_paths:
            attempted_paths.add(path)
            raise ConnectionError(path)
        original_create_text(fs, path, text)

    monkeypatch.setattr(FileSystem, "create_text", fail_first_attempt)
    # One commit bootstraps the state. Each stage then commits its rows, followed by its checkpoint.
    for _ in range(1 + 2 * len(Stage)):
        with pytest.raises(ConnectionError):
            run_monitor_cycle(reopen(), tables)
    run_monitor_cycle(reopen(), tables)
    assert_state_after_one_cycle(reopen())


@pytest.mark.parametrize(
    ("keep_unrouted", "mailed_later"), [(True, [[3], [10]]), (False, [[3]])]
)
def test_unrouted_failures_follow_alert_policy(
    tables, reopen, keep_unrouted, mailed_later
):
    monitor = reopen()
    monitor.log_failures(tables.run_history, NOW)
    monitor.write_alerts(NOW, AlertPolicy(keep_unrouted=keep_unrouted))
    monitor.write_alerts(LATER, OPS_ALERT_POLICY)
    assert values(monitor.outbox, "job_failure_ids") == mailed_later


def test_rows_appended_after_rendering_stay_unsent(tables, reopen):
    monitor = reopen()
    monitor.write_alerts(NOW, OPS_ALERT_POLICY)
    monitor.log_failures(tables.run_history, NOW)
    monitor.mark_sent()
    assert values(monitor.ledger, "job_failure_id", SENT) == [
        (3, True),
        (9, True),
        (10, False),
    ]


def test_late_arriving_outcome_is_not_logged_but_repairs_step_row_once(spark, reopen):
    run_end = NOW - timedelta(hours=1)
    run_start = run_end - timedelta(minutes=1)
    step = history_row(20, step=1, start=run_end)
    outcome = history_row(21, start=run_start, seconds=60)
    full_history_df = make_df(spark, "run_history", [step, outcome])
    monitor = reopen()
    monitor.log_failures(make_df(spark, "run_history", [step]), NOW)
    monitor.write_alerts(NOW, OPS_ALERT_POLICY)
    monitor.mark_sent()
    monitor.log_failures(full_history_df, LATER)
    columns = ["job_failure_id", "job_start_time", "job_failure_message", SENT]
    *existing_rows, step_only_row = values(monitor.ledger, *columns)
    assert step_only_row == (10, run_end, "", True)

    monitor.repair_step_only_rows(full_history_df)
    repaired_version = monitor.store.version
    monitor.repair_step_only_rows(full_history_df)
    assert monitor.store.version == repaired_version
    assert values(monitor.ledger, *columns) == [
        *existing_rows,
        (10, run_start, "message 21", True),
    ]
    assert values(monitor.repairs, "job_failure_id", "old_start_time") == [
        (10, run_end)
    ]


def test_archived_rows_keep_their_ids_and_are_not_logged_again(
    tables, reopen, tmp_path
):
    monitor = reopen()
    for _ in range(2):
        monitor.archive_sent_rows(before=LATER)
    monitor.log_failures(tables.run_history, NOW)
    assert values(monitor.archive, "job_failure_id") == [9]
    assert values(monitor.ledger, "job_failure_id", "instance_id") == [
        (3, 1003),
        (10, 1),
    ]
    assert list(tmp_path.glob("state/archive/*/failure_month=2023-01-01"))


def test_first_cycle_runs_without_existing_dimension_or_ledger(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, job_snapshot=[snapshot_row("a")], run_history=[history_row(1)]
    )
    for table_name in ("jobs", "failures"):
        (tmp_path / f"{table_name}.parquet").unlink()
    report_df = monitoring.monitor_cycle(spark, data_dir, as_of=NOW)
    assert values(report_df, "row_no", "job_name", "mailed_now") == [(1, "job a", True)]


def test_verify_detects_orphaned_failure(spark, tmp_path):
    tables = FleetTables(
        spark, write_tables(tmp_path, failures=[failure_row(1, job_id=99)])
    )
    with pytest.raises(ConstraintViolation, match="job_id"):
        Monitor.taking_over(tables, str(tmp_path / "state")).verify()


def test_failure_report_can_be_queried_with_sql(spark, tables):
    monitoring.failure_report(spark, tables.folder, view="newest_failures")
    latest_df = spark.sql("SELECT job_start_time FROM newest_failures WHERE row_no = 1")
    assert values(latest_df, "job_start_time") == [NOW]


def test_only_first_poll_scans_for_max_id(tables, reopen, spark, monkeypatch):
    run_monitor_cycle(reopen(), tables)
    monkeypatch.delattr("fleetledger.monitor.last_key")
    reopen().log_failures(make_df(spark, "run_history", [history_row(7)]), LATER)
    assert values(reopen().ledger, "job_failure_id") == [3, 9, 10, 11, 12]


def test_reports_read_state_without_modifying_it(spark, tables, reopen, tmp_path):
    run_monitor_cycle(reopen(), tables)
    state_kwargs = {"state_dir": str(tmp_path / "state")}
    paths_before = sorted(tmp_path.rglob("*"))
    monitoring.failure_report(spark, "no tables are read", **state_kwargs)
    assert values(spark.sql("SELECT * FROM failure_report"), SENT) == [True] * 4
    assert monitoring.pending_alert_backlog(
        spark, tables.folder, **state_kwargs
    ).isEmpty()
    assert not monitoring.pending_alert_backlog(spark, tables.folder).isEmpty()
    assert sorted(tmp_path.rglob("*")) == paths_before
    with pytest.raises(FileNotFoundError):
        monitoring.failure_report(
            spark, tables.folder, state_dir=str(tmp_path / "mistyped")
        )


def test_route_edits_persist_across_sync_and_apply_to_next_alert(spark, tables, reopen):
    reopen().sync_catalog(tables.job_snapshot, tables.job_categories)
    expected = {
        ("srv", "A", "email", None): "cleared",
        ("srv", "a", "sms", "555"): "set",
        ("srv", "b", "pager", "1"): "rejected",
        ("srv", "b", "ticket", "queue"): "rejected",
        ("srv", "c", "email", "c@x.example"): "set",
        ("srv", "z", "email", "z@x.example"): "rejected",
    }
    edits_df = spark.createDataFrame(
        [*expected, *expected, ("srv", "b", "ticket", None)], ROUTE_EDITS
    )
    edit_results = values(
        reopen().edit_routes(edits_df), "job_id_guid", "route", "edit_result"
    )
    assert [row[-1] for row in edit_results] == list(expected.values())
    version = reopen().store.version
    reopen().edit_routes(edits_df)
    assert reopen().store.version == version

    snapshot_df = make_df(
        spark, "job_snapshot", [snapshot_row(job, date_modified=NOW) for job in "abc"]
    )
    reopen().run_cycle(
        snapshot_df,
        tables.job_categories,
        tables.run_history,
        NOW,
        policy=OPS_ALERT_POLICY,
    )
    assert values(reopen().jobs, "job_id", *ROUTES.values()) == [
        (1, "555", None, None),
        (5, None, None, None),
        (6, None, "c@x.example", None),
    ]
    assert values(reopen().outbox, "job_id", "recipients") == [
        (1, "ops@x.example"),
        (5, "ops@x.example"),
        (6, "c@x.example"),
    ]


def test_compaction_preserves_rows_even_if_interrupted(
    spark, tables, reopen, monkeypatch
):
    run_monitor_cycle(reopen(), tables)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="would change"
    ):
        patch.setattr("fleetledger.sources.compaction._checksum", lambda df: object())
        reopen().compact()
    assert len(reopen().store.folders("ledger")) == 2
    file_counts_df = monitoring.compact_stores(
        spark, tables.folder, state_dir=reopen().store.root
    )
    assert ("ledger", 2, 1) in values(file_counts_df, *file_counts_df.columns)
    run_monitor_cycle(reopen(), tables, LATER)
    assert_state_after_one_cycle(reopen())
