"""Lossless reading and writing of table exports in CSV, JSON or Parquet.

Booleans are encoded as 0 and 1. The text formats encode binary values as hexadecimal and
timestamps with microsecond precision. CSV has a header row, escapes quotes by doubling them, and
distinguishes null (an empty field) from the empty string (``""``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, to_binary
from pyspark.sql.types import StructField, StructType

from fleetledger.schemas import BINARY, BOOLEAN, STRING, build_schema

FORMATS = ("csv", "json", "parquet")

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_WRITE_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": _TIME_FORMAT,
    },
    "json": {"timestampNTZFormat": _TIME_FORMAT},
    "parquet": {},
}
_READ_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "mode": "FAILFAST",
        # Validate the header against the schema instead of mapping columns by position.
        "enforceSchema": False,
        # By default Spark also reads "" as null. Use Unicode noncharacters, which never occur in text.
        "nullValue": "￿￾",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}


def write_export(
    df: DataFrame,
    path: str,
    fmt: str,
    *,
    compression: str | None = None,
    rows_per_file: int | None = None,
) -> None:
    """Export a DataFrame to a directory that must not already exist.

    CSV files, and text files with a ``compression`` such as gzip, are not splittable and are each
    read by a single task, so large exports should set ``rows_per_file``.
    """
    _check_format(fmt)
    encoded_df = df.select(
        [_encode(field, fmt).alias(field.name) for field in df.schema]
    )
    file_options = {"compression": compression, "maxRecordsPerFile": rows_per_file}
    overrides = {name: value for name, value in file_options.items() if value}
    encoded_df.write.options(**_WRITE_OPTIONS[fmt], **overrides).format(fmt).save(path)


def read_export(
    spark: SparkSession, path: str, schema: StructType, fmt: str
) -> DataFrame:
    """Read an export with the given schema. A value that does not match it fails the job."""
    _check_format(fmt)
    storage_types = {field.name: field.dataType for field in schema}
    if fmt != "parquet":
        storage_types.update(
            {
                name: STRING
                for name, dtype in storage_types.items()
                if dtype in (BOOLEAN, BINARY)
            }
        )
    elif BOOLEAN in storage_types.values():
        # The Parquet footer records whether boolean columns are stored as booleans or integers.
        file_schema = spark.read.parquet(path).schema
        storage_types.update(
            {
                f.name: f.dataType
                for f in file_schema
                if storage_types.get(f.name) == BOOLEAN
            }
        )
    df = (
        spark.read.schema(build_schema(**storage_types))
        .options(**_READ_OPTIONS[fmt])
        .format(fmt)
        .load(path)
    )
    return df.select([_decode(field, fmt).alias(field.name) for field in schema])


def _check_format(fmt: str) -> None:
    if fmt not in FORMATS:
        raise ValueError(
            f"Unknown export format {fmt!r}; expected one of {', '.join(FORMATS)}"
        )


def _encode(field: StructField, fmt: str) -> Column:
    if field.dataType == BOOLEAN:
        return col(field.name).cast("int")
    if field.dataType == BINARY and fmt != "parquet":
        return F.hex(field.name)
    return col(field.name)


def _decode(field: StructField, fmt: str) -> Column:
    if field.dataType == BINARY and fmt != "parquet":
        return to_binary(regexp_replace(field.name, "^0[xX]", ""), lit("hex"))
    return col(field.name).cast(field.dataType)
