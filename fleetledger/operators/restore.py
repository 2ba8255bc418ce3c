"""Generate one restore command per backup, relocating its files to the server's directories.

Plans are text for manual review. This module never executes a command or opens a backup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_set,
    concat,
    desc,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from fleetledger.functions import commands
from fleetledger.functions.commands import Quoting
from fleetledger.operators.joins import lookup_join
from fleetledger.operators.sequences import first_per_key, top_per_key
from fleetledger.schemas import BACKUP_KEY

# Input columns required to build a restore plan.
HEADER_COLUMNS = [*BACKUP_KEY, "set_position", "database_name"]
FILE_COLUMNS = [*BACKUP_KEY, "file_id", "logical_name", "file_type"]


def pick_backup_header(headers: DataFrame) -> DataFrame:
    """Return the header of the last backup set in each backup file."""
    return first_per_key(headers, BACKUP_KEY, [desc("set_position")])


def filter_restorable(selected_headers: DataFrame) -> DataFrame:
    """Keep backups whose selected header has a non-null database name."""
    return selected_headers.filter(col("database_name").isNotNull())


def relocate_files(
    files: DataFrame, servers: DataFrame, *extra_columns: str
) -> DataFrame:
    """Deduplicate files and add ``target_directory`` and ``target_path`` on the backup's server.

    The directory is used as registered, so it should end in a separator. Both values are null if
    the server or its directory is unknown.
    """
    return _with_target_paths(
        files.select(*FILE_COLUMNS, *extra_columns).distinct(), servers
    )


def join_backup_manifest(
    headers: DataFrame, files: DataFrame, servers: DataFrame
) -> DataFrame:
    """Join restorable backups to their relocated files. A backup with no files yields one row."""
    backups = _get_restorable_backups(headers)
    with_files = lookup_join(relocate_files(files, servers), backups, BACKUP_KEY)
    without_files = backups.join(
        files.select(BACKUP_KEY).distinct(), BACKUP_KEY, "left_anti"
    )
    return without_files.unionByName(with_files, allowMissingColumns=True)


def collect_move_clauses(
    relocated: DataFrame, quoting: Quoting = Quoting.QUOTED
) -> DataFrame:
    """Aggregate each backup's files into ``file_count`` and ``move_clauses``, ordered by file ID.

    The clauses are null if any file has no target path, because a partial list would restore that
    file to its original path on the source server. A command is a single value, so its clauses
    must be collected in one task; a database has at most 32,767 files.
    """
    clause = commands.build_move_clause("logical_name", "target_path", quoting).alias(
        "clause"
    )
    sorted_clauses = sort_array(collect_set(struct("file_id", clause)))["clause"]
    is_complete = bool_and(col("target_path").isNotNull())
    return relocated.groupBy(BACKUP_KEY).agg(
        size(sorted_clauses).cast("long").alias("file_count"),
        when(is_complete, array_join(sorted_clauses, "")).alias("move_clauses"),
    )


def render_restore_commands(
    backups: DataFrame, move_clauses: DataFrame, quoting: Quoting = Quoting.QUOTED
) -> DataFrame:
    """Concatenate each backup's RESTORE prefix with its MOVE clauses, if it lists any files."""
    clauses = when(col("file_count").isNull(), "").otherwise(col("move_clauses"))
    command = concat(
        commands.build_restore_prefix("database_name", "backup_path", quoting), clauses
    )
    if quoting == Quoting.VERBATIM:
        command = substring(command, 1, commands.MAX_VERBATIM_LENGTH)
    return backups.join(move_clauses, BACKUP_KEY, "left").select(
        *BACKUP_KEY, "database_name", command.alias("restore_command")
    )


def plan_restores(
    headers: DataFrame,
    files: DataFrame,
    servers: DataFrame,
    quoting: Quoting = Quoting.QUOTED,
) -> DataFrame:
    """Build one restore command for each backup whose last set has a database name."""
    quoting = Quoting(quoting)
    if quoting == Quoting.VERBATIM:
        relocated = _prune_truncated_files(relocate_files(files, servers))
    else:
        # Collecting the clauses already deduplicates them, so skip the extra distinct() shuffle.
        relocated = _with_target_paths(files.select(FILE_COLUMNS), servers)
    move_clauses = collect_move_clauses(relocated, quoting)
    return render_restore_commands(
        _get_restorable_backups(headers), move_clauses, quoting
    )


def _prune_truncated_files(relocated: DataFrame) -> DataFrame:
    """Limit each backup to the number of files that can appear in a truncated verbatim command.

    Files with no target path sort first so that they still make the command null.
    """
    shortest_clause = commands.MOVE_CLAUSE_TEMPLATE.format(
        logical_name="", target_path=""
    )
    max_files = commands.MAX_VERBATIM_LENGTH // len(shortest_clause) + 1
    order_by = [col("target_path").isNotNull(), "file_id"]
    return top_per_key(relocated, BACKUP_KEY, order_by, max_files, "rank")


def _with_target_paths(files: DataFrame, servers: DataFrame) -> DataFrame:
    is_log = col("file_type") == commands.LOG_FILE
    directory = when(is_log, col("default_log_path")).otherwise(
        col("default_data_path")
    )
    path = concat(
        directory, "logical_name", commands.file_extension("file_type", "file_id")
    )
    return lookup_join(files, servers, ["server_name"], "left").select(
        *files.columns, directory.alias("target_directory"), path.alias("target_path")
    )


def _get_restorable_backups(headers: DataFrame) -> DataFrame:
    return filter_restorable(pick_backup_header(headers)).select(
        *BACKUP_KEY, "database_name"
    )
