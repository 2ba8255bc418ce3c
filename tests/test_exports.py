"""Tests that exports round-trip without data loss."""

from datetime import datetime
from decimal import Decimal

import pytest

from fleetledger import FleetTables, schemas
from fleetledger.sources import loading
from fleetledger.sources.exports import FORMATS, read_export, write_export
from tests.builders import file_row, make_df, header_row, values

TEXTS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    "a\r\nb",
    "\r",
    "\n",
    "\\",
    'a\\"b',
    "#x",
    "\\N",
    "é😀",
    "a,b",
]


@pytest.mark.parametrize("fmt", FORMATS)
def test_edge_case_values_round_trip(spark, tmp_path, fmt):
    rows = [
        header_row(
            f"/{index:02d}",
            text,
            server_name=text,
            encryptor_type=text,
            first_lsn=Decimal(10**25 - 1 - index),
            is_damaged=[None, True, False][index % 3],
            encryptor_thumbprint=[None, b"", b"\x00\xff\n,"][index % 3],
            expiration_date=[None, datetime(2024, 3, 10, 2, 30, 0, 1), datetime.max][
                index % 3
            ],
        )
        for index, text in enumerate(TEXTS)
    ]
    headers_df = make_df(spark, "backup_headers", rows)
    write_export(headers_df, str(tmp_path / "export"), fmt)
    loaded_df = read_export(
        spark, str(tmp_path / "export"), schemas.BACKUP_HEADERS, fmt
    )
    assert loaded_df.dtypes == headers_df.dtypes
    assert loaded_df.sort("backup_path").collect() == headers_df.collect()


def test_loads_handwritten_csv_catalog(spark, tmp_path):
    job_line = (
        'srv,AB-1,"load, nightly",2024-01-01 08:00:00.123,2024-01-02T09:00:00,1,7\n'
    )
    (tmp_path / "job_snapshot.csv").write_text(
        ",".join(schemas.JOB_SNAPSHOT.names) + "\n" + job_line * 2
    )
    (tmp_path / "job_categories.csv").write_text(
        "server_name,category_id,category_name\nsrv,7,Loads\n"
    )
    catalog_df = loading.load_job_catalog(spark, str(tmp_path), "csv")
    columns = [
        "job_id_guid",
        "job_name",
        "date_created",
        "enabled",
        "job_category_name",
    ]
    assert values(catalog_df, *columns) == [
        ("ab-1", "load, nightly", datetime(2024, 1, 1, 8, 0, 0, 123000), True, "Loads")
    ]


def test_deduplicates_manifests_and_flags_orphaned_file_lists(spark, tmp_path):
    rows_by_table = {
        "backup_headers": [header_row("/a", backup_set_guid="AB")],
        "backup_files": [file_row("/a", 1, "main"), file_row("/b", 1, "main")],
    }
    for table, rows in rows_by_table.items():
        write_export(
            make_df(spark, table, rows * 2), f"{tmp_path}/{table}.json", "json"
        )
    headers_df = loading.load_backup_headers(spark, str(tmp_path), "json")
    files_df = loading.load_backup_files(spark, str(tmp_path), "json", headers_df)
    assert values(headers_df, "backup_set_guid") == ["ab"]
    assert values(files_df, "backup_path", "has_header") == [
        ("/a", True),
        ("/b", False),
    ]


def test_compressed_file_lists_are_shuffled_once(
    spark, tmp_path, configure, written_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    source_df = make_df(
        spark,
        "backup_files",
        [file_row("/a", 1, "main"), file_row("/b", 1, "main")] * 3,
    )
    export_path = tmp_path / "backup_files.csv"
    write_export(
        source_df.coalesce(1),
        str(export_path),
        "csv",
        compression="gzip",
        rows_per_file=2,
    )
    assert len(list(export_path.glob("*.csv.gz"))) == 3

    headers_df = make_df(spark, "backup_headers", [header_row("/a")])
    files_df = loading.load_backup_files(spark, str(tmp_path), "csv", headers_df)
    assert values(files_df, "backup_path", "has_header") == [
        ("/a", True),
        ("/b", False),
    ]
    # Expect one shuffle for the file lists and one for the header join keys.
    assert [plan.count("Exchange") for plan in written_plans] == [2]


def test_load_fails_on_type_mismatch(spark, tmp_path):
    # This synthetic record is deliberately malformed.
    (tmp_path / "job_categories.json").write_text(
        '{"server_name": "srv", "category_id": "seven"}'
    )
    with pytest.raises(Exception, match="job_categories.json"):
        FleetTables(spark, str(tmp_path), "json").job_categories.collect()


def test_rejects_unsupported_format(spark):
    with pytest.raises(ValueError, match="xml"):
        read_export(spark, "anywhere", schemas.SERVERS, "xml")


def test_header_load_parallelism_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fleetledger.operators.copies._ROWS_PER_TASK", 50)
    paths = [f"/{index:03d}" for index in range(300)]
    source_df = make_df(
        spark, "backup_headers", [header_row(path) for path in paths] * 2
    )
    write_export(
        source_df, f"{tmp_path}/backup_headers.json", "json", compression="gzip"
    )
    headers_df = loading.load_backup_headers(spark, str(tmp_path), "json")
    assert values(headers_df, "backup_path") == paths
    assert len(headers_df.inputFiles()) == 12
