"""Expressions for building restore commands and handling backup and database file names."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, replace, when

from fleetledger.functions.basic import as_column, fill_template

# Restore command templates and the extensions of restored files.
RESTORE_PREFIX_TEMPLATE = (
    "RESTORE DATABASE {database} FROM DISK = N'{path}' WITH REPLACE,STATS=2,RECOVERY"
)
MOVE_CLAUSE_TEMPLATE = ", MOVE N'{logical_name}' TO N'{target_path}'"
CHAIN_STEP_TEMPLATE = (
    "RESTORE {subject} {database} FROM {devices} WITH FILE = {position}, {options}"
)
DEVICE_TEMPLATE = "DISK = N'{path}'"
PRIMARY_EXTENSION = ".mdf"
SECONDARY_EXTENSION = ".ndf"
LOG_EXTENSION = ".ldf"
DATA_FILE, LOG_FILE = "D", "L"
PRIMARY_FILE_ID = 1
MAX_VERBATIM_LENGTH = 4000

_STRIPE_SUFFIX = r"(?i)_[0-9]{1,2}of([0-9]{1,2})\.[a-z]+\z"


class Quoting(str, Enum):
    """How names and paths are quoted in a command.

    ``QUOTED`` escapes them and never truncates the command, so it is always valid. ``VERBATIM``
    matches legacy tooling, for comparison with saved commands: nothing is escaped, secondary file
    extensions get a trailing space, and the command is truncated to 4,000 characters.
    """

    QUOTED = "quoted"
    VERBATIM = "verbatim"


def file_extension(file_type: Column | str, file_id: Column | str) -> Column:
    """Return the extension for a restored database file."""
    type_col = as_column(file_type)
    is_primary = (type_col == DATA_FILE) & (as_column(file_id) == PRIMARY_FILE_ID)
    return (
        when(type_col == LOG_FILE, LOG_EXTENSION)
        .when(is_primary, PRIMARY_EXTENSION)
        .otherwise(SECONDARY_EXTENSION)
    )


def build_restore_prefix(
    database: Column | str, path: Column | str, quoting: Quoting
) -> Column:
    """Build the part of a restore command that precedes the MOVE clauses."""
    database = as_column(database)
    path = as_column(path)
    if quoting == Quoting.QUOTED:
        database = quote_identifier(database)
        path = escape_literal(path)
    return fill_template(RESTORE_PREFIX_TEMPLATE, database=database, path=path)


def build_move_clause(
    logical_name: Column | str, target_path: Column | str, quoting: Quoting
) -> Column:
    """Build the MOVE clause for one file, or return null if its name or target path is null."""
    name = as_column(logical_name)
    target = as_column(target_path)
    if quoting == Quoting.QUOTED:
        name = escape_literal(name)
        target = escape_literal(target)
    else:
        target = concat(
            target, when(target.endswith(SECONDARY_EXTENSION), " ").otherwise("")
        )
    return fill_template(MOVE_CLAUSE_TEMPLATE, logical_name=name, target_path=target)


def quote_identifier(name: Column | str) -> Column:
    """Quote a name as a bracket-delimited SQL identifier."""
    return fill_template("[{name}]", name=replace(name, lit("]"), lit("]]")))


def escape_literal(text: Column | str) -> Column:
    """Escape single quotes for use in a SQL string literal."""
    return replace(text, lit("'"), lit("''"))


def parse_stripe_count(path: Column | str) -> Column:
    """Parse the stripe count from a backup path (4 for ``sales_2of4.bak``), defaulting to 1."""
    return coalesce(regexp_extract(path, _STRIPE_SUFFIX, 1).try_cast("int"), lit(1))
