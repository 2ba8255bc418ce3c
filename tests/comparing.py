"""Helpers for comparing a job's output with its reference SQL query in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetledger import schemas


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each fleet table in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that both results are non-empty with the same schema and rows, ignoring row order."""
    actual = result_df.toArrow()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows > 0
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"\n{got}\n!=\n{wanted}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in non_float_indices]
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
