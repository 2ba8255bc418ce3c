"""Tests for the command-line interface."""

import pytest

from fleetledger import Monitor, cli
from tests.builders import NOW, history_row, snapshot_row, values, write_tables


def test_passes_options_to_job(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, job_snapshot=[snapshot_row("a")], run_history=[history_row(1)]
    )
    state_dir = str(tmp_path / "state")
    report_path = str(tmp_path / "report")
    options = {
        "--state-dir": state_dir,
        "--as-of": NOW.isoformat(),
        "--minutes": "61",
        "--default-recipient": "ops@x.example",
        "--profile": "night",
        "--save": report_path,
    }
    cli.main(
        [
            "monitor_cycle",
            tables_dir,
            *[arg for option in options.items() for arg in option],
        ]
    )
    assert values(spark.read.parquet(report_path), "row_no", "mailed_now") == [
        (1, True)
    ]
    outbox_df = Monitor(spark, state_dir).outbox
    assert values(outbox_df, "recipients", "profile_name", "written_at") == [
        ("ops@x.example", "night", NOW)
    ]


def test_results_are_shown_by_default(spark, small_fleet, capsys):
    cli.main(["plan_restores", small_fleet, "--quoting", "verbatim", "--show", "3"])
    assert "RESTORE DATABASE" in capsys.readouterr().out


def test_restore_target_is_required(small_fleet, capsys):
    with pytest.raises(SystemExit):
        cli.main(["point_in_time_restore_chain", small_fleet])
    assert "--target" in capsys.readouterr().err
