"""Row and table builders for tests. All values are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fleetledger import schemas

NOW = datetime(2024, 3, 6)
LONG_AGO = datetime(2023, 1, 1)


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(table_name, rows), schemas.TABLES[table_name]
    )


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all fleet tables to ``output_dir``; tables that are not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as sorted values, or multiple columns as sorted tuples."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def encode_run_times(start: datetime, seconds: int = 0) -> dict:
    """Encode a start time and duration in the scheduler's integer format."""
    minutes, remaining_seconds = divmod(abs(seconds), 60)
    duration = minutes // 60 * 10000 + minutes % 60 * 100 + remaining_seconds
    return {
        "run_date": int(start.strftime("%Y%m%d")),
        "run_time": int(start.strftime("%H%M%S")),
        "run_duration": duration if seconds >= 0 else -duration,
    }


def history_row(
    instance: int,
    job: str = "a",
    step: int = 0,
    status: int = 0,
    start: datetime = NOW - timedelta(hours=1),
    seconds: int = 0,
    **changes: object,
) -> dict:
    return {
        "server_name": "srv",
        "instance_id": instance,
        "job_id_guid": job,
        "step_id": step,
        "step_name": f"step {step}",
        "run_status": status,
        **encode_run_times(start, seconds),
        "message": f"message {instance}",
        "sql_severity": 16,
        "sql_message_id": 50000,
        "retries_attempted": 0,
        "collected_at": start + timedelta(seconds=seconds),
        **changes,
    }


def snapshot_row(job: str, **changes: object) -> dict:
    return {
        "server_name": "srv",
        "job_id_guid": job,
        "job_name": f"job {job}",
        "date_created": LONG_AGO,
        "date_modified": LONG_AGO,
        "enabled": True,
        **changes,
    }


def job_row(job_id: int, job: str, **changes: object) -> dict:
    return {
        "server_name": "srv",
        "job_id_guid": job,
        "job_id": job_id,
        "job_name": f"job {job}",
        "job_create_datetime": LONG_AGO,
        "job_last_modified_datetime": LONG_AGO,
        "job_category_name": "",
        "is_enabled": True,
        "is_deleted": False,
        **changes,
    }


def failure_row(
    failure_id: int, job_id: int = 1, at: datetime = NOW, **changes: object
) -> dict:
    return {
        "job_failure_id": failure_id,
        "server_name": "srv",
        "job_id": job_id,
        "instance_id": 1000 + failure_id,
        "job_start_time": at,
        "job_failure_time": at,
        "job_failure_step_number": 1,
        "job_failure_step_name": "load",
        "job_failure_message": "run failed",
        "job_step_failure_message": "step failed",
        "job_step_severity": 16,
        "job_step_message_id": 50000,
        "retries_attempted": 0,
        schemas.SENT: False,
        **changes,
    }


def header_row(
    path: str, database: str | None = "shop", position: int = 1, **changes: object
) -> dict:
    return {
        "server_name": "srv",
        "backup_path": path,
        "set_position": position,
        "database_name": database,
        **changes,
    }


def file_row(
    path: str,
    file_id: int,
    name: str | None,
    type_code: str | None = "D",
    **changes: object,
) -> dict:
    return {
        "server_name": "srv",
        "backup_path": path,
        "file_id": file_id,
        "logical_name": name,
        "file_type": type_code,
        **changes,
    }


def server_row(
    name: str = "srv", data: str | None = "/data/", log: str | None = "/log/"
) -> dict:
    return {"server_name": name, "default_data_path": data, "default_log_path": log}
