"""Tests for parsing and merging raw history. The corrupt records used here are synthetic."""

import csv
import io
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fleetledger import schemas
from fleetledger.operators.constraints import ConstraintViolation
from fleetledger.plans import ingestion
from fleetledger.sources.history_store import HistoryStore
from fleetledger.sources.raw_history import REQUIRED_COLUMNS, parse_records
from tests.builders import NOW, make_df, history_row, values

FIELD_NAMES = schemas.HISTORY_RECORD.names


def make_csv_record(instance="1", step="0", date="20240305", message="text", tail="0"):
    return f"srv,{instance},AB,{step},name,0,{date},5,0,{message},0,0,{tail}"


def make_json_record(**overrides):
    record = {"server_name": "srv", "instance_id": 1, "job_id_guid": "AB", "step_id": 0}
    return json.dumps({**record, "run_status": 0, "message": "text", **overrides})


def make_exports_df(spark, records, export_file="f"):
    rows = [
        {
            "export_file": export_file,
            "record_no": record_no,
            "export_format": fmt,
            "raw_record": raw,
        }
        for record_no, (fmt, raw) in enumerate(records)
    ]
    return make_df(spark, "history_exports", rows)


def parse_with_stdlib(fmt, raw):
    """Parse a record with the standard library and return its values, or None if malformed."""
    try:
        if fmt == "json":
            payload = json.loads(raw)
            record = {name: payload.get(name) for name in FIELD_NAMES}
        else:
            (fields,) = csv.reader(io.StringIO(raw, newline=""), strict=True)
            record = {
                name: text or None
                for name, text in zip(FIELD_NAMES, fields, strict=True)
            }
    except (AttributeError, TypeError, ValueError, csv.Error):
        return None
    for field in schemas.HISTORY_RECORD:
        field_type = str if field.dataType == schemas.STRING else int
        if (
            fmt == "csv"
            and field_type is int
            and re.fullmatch(r"-?\d+", record[field.name] or "")
        ):
            record[field.name] = int(record[field.name])
        value = record[field.name]
        if type(value) is not field_type and (
            value is not None or field.name in REQUIRED_COLUMNS
        ):
            return None
    return tuple({**record, "job_id_guid": record["job_id_guid"].lower()}.values())


def read_ordered_records(data_dir):
    rows = pq.read_table(f"{data_dir}/history_exports.parquet").to_pylist()
    for row in sorted(rows, key=lambda row: (row["export_file"], row["record_no"])):
        parsed = parse_with_stdlib(row["export_format"], row["raw_record"])
        yield row["export_file"], row["record_no"], parsed


def test_parser_preserves_text_verbatim(spark):
    cases = [
        ("csv", make_csv_record(message='" a,""b""\r\nc\\"'), ' a,"b"\r\nc\\'),
        ("csv", make_csv_record(message=" padded "), " padded "),
        ("csv", make_csv_record(message='""', step='"2"', tail=""), None),
        (
            "csv",
            make_csv_record(message='"' + 'x""' * 20_000 + '"', date="20249999"),
            'x"' * 20_000,
        ),
        ("json", make_json_record(message="", extra={"ignored": [1]}), ""),
        (
            "json",
            " " + make_json_record(message="é😀\r\n", run_date=None) + "\n",
            "é😀\r\n",
        ),
    ]
    parsed_df = parse_records(make_exports_df(spark, [case[:2] for case in cases]))
    assert values(parsed_df, "record_no", "is_malformed", "job_id_guid", "message") == [
        (record_no, False, "ab", case[2]) for record_no, case in enumerate(cases)
    ]


def test_parser_flags_malformed_records(spark):
    bad_csv = [
        None,
        "",
        ",".join(FIELD_NAMES),
        make_csv_record()[:-2],
        make_csv_record(tail="0,0"),
        make_csv_record(message='"unclosed'),
        make_csv_record(message='"closed"early'),
        make_csv_record(message="two\nlines"),
        make_csv_record(instance=""),
        make_csv_record(instance=str(2**63)),
        make_csv_record(date="n/a"),
        make_csv_record(date="1.0"),
        make_csv_record(date=str(2**31)),
    ]
    bad_json = [
        None,
        "",
        "null",
        f"[{make_json_record()}]",
        make_json_record()[:-1],
        make_json_record() + " trailing",
        make_json_record() + "," + make_json_record(),
        make_json_record().replace('"', "'"),
        make_json_record(step_id=None),
        make_json_record(run_date="20240305"),
        make_json_record(run_date=1.5),
        make_json_record(run_date=True),
        make_json_record(run_date=2**31),
        make_json_record(message=5),
        make_json_record(message={"a": 1}),
    ]
    records = [("csv", raw) for raw in bad_csv] + [("json", raw) for raw in bad_json]
    records += [("xml", make_csv_record()), ("JSON", make_json_record())]
    parsed_df = parse_records(make_exports_df(spark, records))
    assert values(parsed_df, "record_no", "is_malformed", "raw_record") == [
        (record_no, True, raw) for record_no, (_, raw) in enumerate(records)
    ]


def test_ingestion_matches_stdlib_parsers(spark, medium_fleet):
    expected = {}
    for export_file, record_no, parsed in read_ordered_records(medium_fleet):
        if parsed:
            expected.setdefault(parsed[:2], (*parsed, export_file, record_no))
    ingested_df = ingestion.ingest_history_exports(spark, medium_fleet)
    assert Counter(map(tuple, ingested_df.collect())) == Counter(expected.values())


def test_merge_summary_accounts_for_every_record(spark, medium_fleet):
    stored_rows = pq.read_table(f"{medium_fleet}/run_history.parquet").to_pylist()
    existing_keys = {(row["server_name"], row["instance_id"]) for row in stored_rows}
    seen_keys = set()
    expected = Counter()
    for export_file, _, parsed in read_ordered_records(medium_fleet):
        if not parsed:
            status = "malformed"
        elif parsed[:2] in seen_keys:
            status = "repeated"
        else:
            status = "already_landed" if parsed[:2] in existing_keys else "inserted"
            seen_keys.add(parsed[:2])
        expected.update([(export_file, "records"), (export_file, status)])
    summary_df = ingestion.merge_history_exports(spark, medium_fleet)
    actual = {
        (row[0], name): row[name]
        for row in summary_df.collect()
        for name in summary_df.columns[1:]
    }
    assert Counter(actual) == expected


def test_merge_is_insert_only_and_idempotent(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    store.load(make_df(spark, "run_history", [history_row(1), history_row(1)]))
    records = [
        make_csv_record("1", date="20240101"),
        make_csv_record("2", date="20240306"),
        make_csv_record("2"),
        "oops",
    ]
    exports_df = make_exports_df(spark, [("csv", raw) for raw in records])

    assert tuple(store.merge(exports_df, NOW).first()) == ("f", 4, 1, 1, 1, 1)
    assert tuple(store.merge(exports_df, NOW).first()) == ("f", 4, 1, 1, 2, 0)
    assert values(store.rows, "instance_id", "run_date", "message") == [
        (1, 20240305, "message 1"),
        (2, 20240306, "text"),
    ]
    assert values(store.quarantine, "export_file", "record_no", "raw_record") == [
        ("f", 3, "oops")
    ]
    assert len(list(tmp_path.glob("run_history/*/run_date=*"))) == 2
    store.verify()


def test_verify_detects_conflicting_rows_with_duplicate_key(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    store.load(
        make_df(spark, "run_history", [history_row(1), history_row(1, message="other")])
    )
    with pytest.raises(ConstraintViolation, match="instance_id"):
        store.verify()


def test_load_limits_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fleetledger.operators.copies._ROWS_PER_TASK", 100)
    store = HistoryStore(spark, str(tmp_path))
    store.load(make_df(spark, "run_history", [history_row(n) for n in range(1000)] * 2))
    assert values(store.rows, "instance_id") == list(range(1000))
    rows_per_file_df = (
        store.rows.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert max(values(rows_per_file_df, "count")) <= 100
