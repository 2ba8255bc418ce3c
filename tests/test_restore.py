"""Tests for RESTORE command generation, with hand-written expected results."""

import pytest

from fleetledger.functions.commands import Quoting
from fleetledger.operators.restore import plan_restores
from fleetledger.plans import backups
from tests.builders import (
    file_row,
    make_df,
    header_row,
    server_row,
    values,
    write_tables,
)

RESTORE_OPTIONS = "WITH REPLACE,STATS=2,RECOVERY"


def collect_restore_commands(spark, headers, files, quoting):
    plans_df = plan_restores(
        make_df(spark, "backup_headers", headers),
        make_df(spark, "backup_files", files + files),
        make_df(spark, "servers", [server_row()]),
        quoting,
    )
    return dict(values(plans_df, "backup_path", "restore_command"))


@pytest.mark.parametrize(
    ("quoting", "expected"),
    [
        (
            Quoting.QUOTED,
            f"RESTORE DATABASE [a]]b] FROM DISK = N'/it''s.bak' {RESTORE_OPTIONS}"
            ", MOVE N'main' TO N'/data/main.mdf', MOVE N'log' TO N'/log/log.ldf'"
            ", MOVE N'o''k' TO N'/data/o''k.ndf'",
        ),
        (
            Quoting.VERBATIM,
            f"RESTORE DATABASE a]b FROM DISK = N'/it's.bak' {RESTORE_OPTIONS}"
            ", MOVE N'main' TO N'/data/main.mdf', MOVE N'log' TO N'/log/log.ldf'"
            ", MOVE N'o'k' TO N'/data/o'k.ndf '",
        ),
    ],
    ids=["quoted", "verbatim"],
)
def test_command_text(spark, quoting, expected):
    path = "/it's.bak"
    files = [
        file_row(path, 3, "o'k"),
        file_row(path, 1, "main"),
        file_row(path, 2, "log", "L"),
    ]
    assert collect_restore_commands(
        spark, [header_row(path, "a]b")], files, quoting
    ) == {path: expected}


def test_incomplete_manifests(spark):
    headers = [
        header_row("/bare"),
        header_row("/unnamed_file"),
        header_row("/elsewhere", server_name="unregistered"),
        header_row("/last_set_unnamed"),
        header_row("/last_set_unnamed", None, position=2),
    ]
    files = [
        file_row("/unnamed_file", 1, "main"),
        file_row("/unnamed_file", 2, None),
        file_row("/elsewhere", 1, "main", server_name="unregistered"),
        file_row("/no_header", 1, "main"),
    ]
    assert collect_restore_commands(spark, headers, files, Quoting.QUOTED) == {
        "/bare": f"RESTORE DATABASE [shop] FROM DISK = N'/bare' {RESTORE_OPTIONS}",
        "/unnamed_file": None,
        "/elsewhere": None,
    }


def test_only_verbatim_commands_are_truncated(spark):
    headers = [header_row("/big")]
    files = [file_row("/big", n, "", "L") for n in range(1, 501)]
    move_clauses = ", MOVE N'' TO N'/log/.ldf'" * 500
    full_command = (
        f"RESTORE DATABASE shop FROM DISK = N'/big' {RESTORE_OPTIONS}{move_clauses}"
    )
    assert (
        collect_restore_commands(spark, headers, files, Quoting.VERBATIM)["/big"]
        == full_command[:4000]
    )
    assert collect_restore_commands(spark, headers, files, Quoting.QUOTED)[
        "/big"
    ].endswith(RESTORE_OPTIONS + move_clauses)


def test_null_file_name_past_truncation_limit_yields_null_command(spark):
    files = [file_row("/big", n, None if n == 500 else "f") for n in range(1, 501)]
    assert collect_restore_commands(
        spark, [header_row("/big")], files, Quoting.VERBATIM
    ) == {"/big": None}


def test_rerun_overwrites_stored_plans(spark, tmp_path):
    for path in ("first", "second"):
        data_dir = write_tables(tmp_path / path, backup_headers=[header_row(path)])
        plans_df = backups.plan_restores(
            spark, data_dir, output_dir=str(tmp_path / "plans")
        )
        assert values(plans_df, "backup_path") == [path]
