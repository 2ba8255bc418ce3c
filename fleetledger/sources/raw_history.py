"""Strict parsing of run history delivered as raw CSV or JSON records.

Spark's parsers are permissive: they pad short CSV records, stop after the first JSON value and
coerce numbers to strings. Each format gets an additional validation check so that truncated or
wrongly typed records are not ingested as valid rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_csv,
    from_json,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from fleetledger.functions.basic import all_of, all_not_null
from fleetledger.operators.sequences import first_per_key
from fleetledger.schemas import (
    HISTORY_EXPORTS,
    HISTORY_KEY,
    HISTORY_RECORD,
    STRING,
    build_schema,
)
from fleetledger.sources.tables import lowercase_guids

REQUIRED_COLUMNS = (
    "server_name",
    "instance_id",
    "job_id_guid",
    "step_id",
    "run_status",
)

_CSV_TEXT = r'(?:"(?:[^"]++|"")*+"|[^",\n][^,\n]*+)?'
_CSV_INTEGER = r'(?:[+-]?[0-9]++|"(?:[+-]?[0-9]++)?")?'
_CSV_RECORD = r"\A{}\z".format(
    ",".join(
        _CSV_TEXT if field.dataType == STRING else _CSV_INTEGER
        for field in HISTORY_RECORD
    )
)

_CORRUPT_RECORD_COLUMN = "unparsed"
_PARSED_RECORD = build_schema(HISTORY_RECORD, **{_CORRUPT_RECORD_COLUMN: STRING})


def parse_records(exports_df: DataFrame) -> DataFrame:
    """Parse each raw record into the history columns and add an ``is_malformed`` flag.

    Only malformed records keep their ``raw_record``, to avoid holding the same data twice.
    """
    raw_record = col("raw_record")
    fmt = col("export_format")
    schema = _PARSED_RECORD.simpleString()
    options = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    # Wrap the object in an array so trailing text becomes a parse error or a second element.
    json_array = try_parse_json(concat(lit("["), raw_record, lit("]")))
    record = when(
        (fmt == "csv") & raw_record.rlike(_CSV_RECORD),
        from_csv(raw_record, schema, {**options, "escape": '"'}),
    ).when(_is_valid_json_record(col("json")), from_json(raw_record, schema, options))
    parsed_df = (
        exports_df.withColumn("json", when(fmt == "json", json_array))
        .withColumn("record", record)
        .select(*HISTORY_EXPORTS.names, "record.*")
    )
    is_malformed = col(_CORRUPT_RECORD_COLUMN).isNotNull() | ~all_not_null(
        *REQUIRED_COLUMNS
    )
    return (
        lowercase_guids(parsed_df)
        .withColumns(
            {"is_malformed": is_malformed, "raw_record": when(is_malformed, raw_record)}
        )
        .drop(_CORRUPT_RECORD_COLUMN)
    )


def deduplicate_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the first valid record per history key, ordered by file name and record number."""
    order_columns = ["export_file", "record_no"]
    valid_df = parsed_df.filter(~col("is_malformed")).select(
        *HISTORY_RECORD.names, *order_columns
    )
    return first_per_key(valid_df, HISTORY_KEY, order_columns)


def malformed_records(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed records in their original raw form."""
    return parsed_df.filter("is_malformed").select(HISTORY_EXPORTS.names)


def _is_valid_json_record(json_array: Column) -> Column:
    """Check that the array has one element whose string fields contain only strings or nulls."""

    def get_type_at(path: str) -> Column:
        return coalesce(
            schema_of_variant(try_variant_get(json_array, path, "variant")), lit("VOID")
        )

    string_columns = [
        field.name for field in HISTORY_RECORD if field.dataType == STRING
    ]
    has_single_element = (
        json_array.isNotNull() & try_variant_get(json_array, "$[1]", "variant").isNull()
    )
    return has_single_element & all_of(
        get_type_at(f"$[0].{name}").isin("STRING", "VOID") for name in string_columns
    )
