"""Tests for streaming jobs, restarting the query between input batches."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetledger import AlertPolicy, FleetTables, streaming
from fleetledger.plans import streams
from fleetledger.schemas import SENT
from tests.builders import (
    NOW,
    arrow_table,
    failure_row,
    file_row,
    make_df,
    header_row,
    history_row,
    job_row,
    server_row,
    snapshot_row,
    values,
    write_tables,
)

OPS_ALERT_POLICY = AlertPolicy("ops@x.example")


def at(hours):
    return NOW + timedelta(hours=hours)


class StreamHarness:
    """Writes input batches to source directories and runs a streaming job over them."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inboxes = base_dir / "inbox"
        self.folder = base_dir / "job"
        self.deliveries = 0

    def start(self, job, tables, **trigger):
        self.deliveries += 1
        for table, rows in tables.items():
            (self.inboxes / table).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                arrow_table(table, rows),
                self.inboxes / table / f"{self.deliveries}.parquet",
            )
        inputs = [
            streaming.read_stream(self.spark, str(self.inboxes / t), t) for t in tables
        ]
        return job.start(*inputs, state_partitions=2, **trigger)

    def deliver(self, job, **tables):
        """Process one input batch and return the total number of rows left in the state store."""
        query = self.start(job, tables, availableNow=True)
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    def finish(self, job, **tables):
        job.finish(self.start(job, tables))

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash right after publishing a batch."""
        commits_dir = self.folder / "_checkpoint" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_deduplicates_across_batches_and_evicts_expired_keys(spark, feed):
    job = streaming.DedupHistoryStream(spark, str(feed.folder))
    first_batch = [
        history_row(1, start=at(0), run_date=None),
        history_row(1, start=at(0), server_name="b"),
    ]
    assert feed.deliver(job, run_history=first_batch + first_batch) == 2
    assert (
        feed.deliver(
            job, run_history=[*first_batch, history_row(2, "AB", start=at(100))]
        )
        == 1
    )
    feed.forget_last_commit()
    feed.finish(job, run_history=first_batch)
    assert values(job.rows, "server_name", "instance_id", "job_id_guid") == [
        ("b", 1, "a"),
        ("srv", 1, "a"),
        ("srv", 2, "ab"),
    ]


def test_incidents_wait_for_job_outcome_until_timeout(spark, feed):
    job = streaming.IncidentStream(spark, str(feed.folder))
    steps = [
        history_row(1, "a", step=1, start=at(0)),
        history_row(2, "b", step=1, start=at(0)),
    ]
    future_dated_row = history_row(3, "c", start=at(9000), collected_at=at(1))
    feed.deliver(job, run_history=[*steps, future_dated_row])
    feed.deliver(job, run_history=[history_row(4, "d", status=1, start=at(24))])
    assert job.incidents.isEmpty()

    on_time_row = history_row(5, "a", start=at(0), collected_at=at(24))
    late_row = history_row(6, "b", start=at(0), collected_at=at(25))
    state_row_count = feed.deliver(
        job, run_history=[*steps, on_time_row, late_row, late_row]
    )
    closed_incidents = [(1, "step_caused"), (2, "step_only")]
    assert values(job.incidents, "instance_id", "failure_kind") == closed_incidents
    assert state_row_count == len([future_dated_row, late_row])

    feed.forget_last_commit()
    feed.finish(job, run_history=steps)
    assert values(job.incidents, "instance_id", "failure_kind") == [
        *closed_incidents,
        (3, "job_only"),
    ]
    assert values(job.late_rows, "instance_id") == [6]


def test_failure_rate_windows_close_on_arrivals_or_heartbeats(spark, feed):
    job = streaming.FailureRateStream(spark, str(feed.folder))
    failed_run = history_row(1, start=at(0))
    feed.deliver(
        job,
        run_history=[
            failed_run,
            history_row(2, status=1, start=at(9000), collected_at=at(0)),
        ],
    )
    late_run = history_row(4, start=at(-1), collected_at=at(23.5))
    feed.deliver(
        job, run_history=[failed_run, history_row(3, status=1, start=at(0.5)), late_run]
    )
    assert job.rows.isEmpty()

    job.clock.heartbeat(at(48))
    feed.deliver(job, run_history=[])
    assert values(job.rows, "period_start", "run_count", "failure_rate") == [
        (at(-0.75), 1, 1.0),
        (at(-0.5), 1, 1.0),
        (at(-0.25), 2, 0.5),
        (at(0), 2, 0.5),
    ]


def test_hourly_window_split_across_batches_emits_one_digest(spark, feed):
    jobs = [job_row(1, "a")]
    job = streaming.HourlyAlertStream(
        spark, str(feed.folder), lambda: make_df(spark, "jobs", jobs), OPS_ALERT_POLICY
    )
    feed.deliver(
        job,
        failures=[failure_row(2, at=at(0)), failure_row(9, at=at(0.1), **{SENT: True})],
    )
    feed.deliver(job, failures=[failure_row(1, at=at(0.9)), failure_row(3, at=at(2))])
    assert values(job.outbox, "hour_start", "job_failure_ids") == [(at(0), [2, 1])]

    feed.forget_last_commit()
    jobs.append(job_row(2, "created meanwhile"))
    feed.finish(
        job, failures=[failure_row(3 + job_id, job_id, at(2)) for job_id in (1, 2, 3)]
    )
    assert values(job.outbox, "hour_start", "job_failure_ids") == [
        (at(0), [2, 1]),
        (at(2), [3, 4]),
        (at(2), [5]),
    ]
    assert values(job.acknowledged, "job_failure_id") == [1, 2, 3, 4, 5]


def test_failure_streaks_continue_across_batches(spark, feed):
    job = streaming.JobHealthStream(spark, str(feed.folder))
    rows = [
        history_row(n, status=int(status), start=at(n))
        for n, status in enumerate("001003001000")
    ]
    feed.deliver(job, run_history=rows[:5])
    feed.deliver(job, run_history=rows[3:8])
    feed.forget_last_commit()
    feed.finish(job, run_history=rows)
    assert values(job.events, "instance_id", "new_state", "failed_runs") == [
        (6, "down", 3),
        (8, "up", 4),
        (11, "down", 3),
    ]


def test_snapshots_apply_per_server_when_split_across_batches(spark, feed):
    job = streaming.CatalogSyncStream(
        spark, str(feed.folder), make_df(spark, "job_categories", [])
    )

    def make_snapshot(hour, *job_guids, **overrides):
        return [
            snapshot_row(guid, snapshot_at=at(hour), **overrides) for guid in job_guids
        ]

    initial_rows = make_snapshot(0, "steady", "returns", "edited") + make_snapshot(
        0, "quiet", server_name="other"
    )
    feed.deliver(job, job_snapshot_archive=initial_rows + make_snapshot(1, "added"))
    initial_ids = values(job.jobs, "job_id", "job_id_guid")
    feed.forget_last_commit()
    remaining_rows = make_snapshot(1, "STEADY") + make_snapshot(
        2, "steady", "returns", "added", "a_late", job_name="renamed"
    )
    feed.finish(
        job,
        job_snapshot_archive=initial_rows
        + remaining_rows
        + make_snapshot(2, "edited", date_modified=NOW),
    )

    assert values(job.jobs, "job_id", "job_id_guid") == [*initial_ids, (6, "a_late")]
    assert values(job.jobs, "job_name", "applied_at", "is_deleted") == [
        ("job added", at(1), False),
        ("job edited", at(2), False),
        ("job quiet", at(0), False),
        ("job returns", at(0), True),
        ("job steady", at(0), False),
        ("renamed", at(2), False),
    ]


def test_restore_plans_update_when_headers_and_files_arrive_in_any_order(spark, feed):
    job = streaming.RestorePlanStream(
        spark, str(feed.folder), make_df(spark, "servers", [server_row()])
    )

    def summarize_plans():
        plans = job.plans.collect()
        return {
            p.backup_path: (p.database_name, p.restore_command.count("MOVE"))
            for p in plans
        }

    early_file = file_row("/a", 1, "main")
    feed.deliver(
        job,
        backup_headers=[header_row("/b"), header_row("/c")],
        backup_files=[early_file],
    )
    assert summarize_plans() == {"/b": ("shop", 0), "/c": ("shop", 0)}
    feed.deliver(
        job,
        backup_headers=[header_row("/a", "later", 2), header_row("/b", None, 2)],
        backup_files=[],
    )
    assert summarize_plans() == {"/a": ("later", 1), "/c": ("shop", 0)}
    assert [rewrite.files_after for rewrite in job.compact()] == [1, 1]
    feed.forget_last_commit()
    feed.finish(
        job,
        backup_headers=[header_row("/a")],
        backup_files=[early_file, file_row("/a", 2, "log")],
    )
    assert summarize_plans() == {"/a": ("later", 2), "/c": ("shop", 0)}


def test_polls_process_exactly_the_rows_collected_by_poll_time(spark, feed, tmp_path):
    catalog_dir = write_tables(
        tmp_path / "catalog", job_snapshot=[snapshot_row(guid) for guid in "abc"]
    )
    job = streaming.MonitorStream(
        spark,
        str(feed.folder),
        FleetTables(spark, catalog_dir),
        at(1),
        timedelta(hours=1),
        at(2),
        policy=OPS_ALERT_POLICY,
    )
    step = history_row(1, "a", step=1, start=at(0), collected_at=at(1))
    feed.deliver(job, run_history=[step, step])
    assert job.monitor.ledger.isEmpty()

    feed.forget_last_commit()
    rows = [
        step,
        history_row(2, "b", start=at(0), collected_at=at(1)),
        history_row(3, "a", start=at(0), collected_at=at(1.5)),
        history_row(4, "c", start=at(2)),
        history_row(5, "c", start=at(7)),
    ]
    feed.finish(job, run_history=rows)
    assert values(
        job.monitor.ledger, "instance_id", "failure_kind", "logged_at", SENT
    ) == [
        (1, "step_only", at(1), True),
        (2, "job_only", at(1), True),
        (4, "job_only", at(2), True),
    ]
    assert all(rewrite.differences().isEmpty() for rewrite in job.compact())
    feed.finish(job, run_history=rows)
    assert [
        len(job.store.folders(name)) for name in ("run_history", "ledger", "outbox")
    ] == [1] * 3
    assert values(job.landed, "instance_id") == [1, 2, 3, 4, 5]
    assert job.monitor.outbox.count() == 3


def test_late_file_from_second_server_is_fully_ingested(spark, feed):
    job = streaming.DedupHistoryStream(spark, str(feed.folder))
    first_server_rows = [
        history_row(hour, start=at(hour)) for hour in (0, 75, 76, 77, 100)
    ]
    second_server_rows = [{**row, "server_name": "second"} for row in first_server_rows]
    feed.deliver(job, run_history=first_server_rows)
    # State holds the first server's last four keys and the second's keys ahead of the watermark.
    assert (
        feed.deliver(
            job, run_history=first_server_rows + second_server_rows + second_server_rows
        )
        == 4 + 2
    )
    job.compact()
    feed.forget_last_commit()
    feed.finish(job, run_history=second_server_rows)
    assert values(job.rows, "instance_id") == [0, 0, 75, 75, 76, 76, 77, 77, 100, 100]


def test_out_of_order_rows_are_classified_or_recorded_as_late(spark, feed):
    job = streaming.IncidentStream(spark, str(feed.folder))
    step = history_row(1, step=1, start=at(0))
    recent_run = history_row(2, start=at(100))
    feed.deliver(job, run_history=[step, recent_run])
    outcome = history_row(3, start=at(0))
    second_server_rows = [
        {**row, "server_name": "second"} for row in (step, outcome, recent_run)
    ]
    for _ in range(2):
        assert feed.deliver(job, run_history=[step, outcome, *second_server_rows]) == 2
        assert values(job.incidents, "server_name", "failure_kind") == [
            ("second", "step_caused"),
            ("srv", "step_only"),
        ]
        assert values(job.late_rows, "server_name", "instance_id") == [("srv", 3)]


def test_runs_that_miss_their_windows_are_recorded_as_late(spark, feed):
    job = streaming.FailureRateStream(spark, str(feed.folder), disorder_seconds=0)
    on_time_rows = [
        history_row(1, start=at(0)),
        history_row(2, status=1, start=at(100)),
    ]
    feed.deliver(job, run_history=on_time_rows)
    boundary_rows = [
        history_row(3, start=at(76) - timedelta(seconds=1)),
        history_row(4, start=at(76)),
    ]
    collected_late = history_row(5, start=at(80), collected_at=at(105))
    feed.finish(job, run_history=[*on_time_rows, *boundary_rows, collected_late])
    assert values(job.late_rows, "instance_id") == [3, 5]
    assert values(job.rows, "failed_runs") == [1] * 8


@pytest.mark.parametrize("has_arrival_time", [False, True])
def test_future_dated_row_does_not_suppress_other_alerts(
    spark, tmp_path, has_arrival_time
):
    data_dir = write_tables(tmp_path, jobs=[job_row(1, "a"), job_row(2, "b")])
    source_dir = tmp_path / "failures.parquet"
    source_dir.unlink()
    source_dir.mkdir()
    batches_by_hour = {
        0.2: [failure_row(1, at=at(0.1)), failure_row(2, at=at(1.75))],
        0.4: [failure_row(3, at=at(0.3)), failure_row(4, 2, at=at(0.3))],
        3: [failure_row(5, at=at(3))],
    }
    for hour, rows in batches_by_hour.items():
        arrival_times = pa.array(
            [at(hour) if has_arrival_time else None] * len(rows), pa.timestamp("us")
        )
        batch = arrow_table("failures", rows).append_column("logged_at", arrival_times)
        pq.write_table(batch, source_dir / f"{hour}.parquet")
        digests_df = streams.stream_digests(
            spark, data_dir, state_dir=str(tmp_path / "state")
        )
    expected = [[1, 3], [2], [4]] if has_arrival_time else [[1], [2], [3], [4]]
    assert values(digests_df, "job_failure_ids") == expected


def test_out_of_order_job_outcome_is_recorded_as_late(spark, feed):
    job = streaming.JobHealthStream(spark, str(feed.folder))
    rows = [history_row(hour, start=at(hour)) for hour in range(3)]
    feed.deliver(job, run_history=[rows[0], rows[2]])
    feed.finish(job, run_history=rows)
    assert values(job.late_rows, "instance_id") == [1]


def test_snapshots_may_arrive_in_any_order(spark, feed):
    job = streaming.CatalogSyncStream(
        spark, str(feed.folder), make_df(spark, "job_categories", [])
    )
    feed.deliver(job, job_snapshot_archive=[snapshot_row("stays", snapshot_at=at(2))])
    earlier_snapshot = [
        snapshot_row(guid, snapshot_at=at(1)) for guid in ("stays", "gone")
    ]
    feed.finish(job, job_snapshot_archive=earlier_snapshot)
    assert values(job.jobs, "job_id_guid", "applied_at", "is_deleted") == [
        ("gone", at(1), True),
        ("stays", at(1), False),
    ]


@pytest.mark.parametrize(
    ("catch_up", "table", "row_at", "options"),
    [
        (
            streams.stream_rates,
            "run_history",
            lambda n: history_row(n, start=at(n)),
            {},
        ),
        (streams.stream_digests, "failures", lambda n: failure_row(n, at=at(n)), {}),
        (
            streams.stream_catalog,
            "job_snapshot_archive",
            lambda n: snapshot_row(str(n), snapshot_at=at(n)),
            {},
        ),
        (
            streams.stream_polls,
            "run_history",
            lambda n: history_row(n, start=at(n)),
            {"first_poll": at(1), "poll_minutes": 10_000},
        ),
    ],
)
def test_catch_up_run_resumes_from_checkpoint(
    spark, tmp_path, catch_up, table, row_at, options
):
    data_dir = write_tables(
        tmp_path, jobs=[job_row(1, "a")], job_snapshot=[snapshot_row("a")]
    )
    source_dir = tmp_path / f"{table}.parquet"
    source_dir.unlink()
    source_dir.mkdir()
    row_counts = []
    for hour in (0, 48):
        pq.write_table(
            arrow_table(table, [row_at(hour)]), source_dir / f"{hour}.parquet"
        )
        row_counts.append(
            catch_up(
                spark, data_dir, state_dir=str(tmp_path / "state"), **options
            ).count()
        )
    # The first row's output is emitted once the second arrives, but snapshots apply immediately.
    expected = {streams.stream_rates: [0, 4], streams.stream_catalog: [1, 2]}
    assert row_counts == expected.get(catch_up, [0, 1])
