"""Preflight checks that detect problems with planned restores before they are run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnull,
    length,
    lit,
    lower,
    posexplode,
    right,
    size,
    sort_array,
    struct,
    when,
)

from fleetledger.analytics.backup_sets import (
    AGE_ORDER,
    FULL,
    is_type,
    newest_per_database,
    set_catalog,
    usable,
)
from fleetledger.functions import commands
from fleetledger.functions.basic import is_true, zero_if_null
from fleetledger.functions.commands import Quoting
from fleetledger.operators.joins import lookup_join
from fleetledger.operators.restore import relocate_files
from fleetledger.operators.sequences import running_max, scan
from fleetledger.schemas import BACKUP_KEY, DATABASE_KEY


def check_restore_readiness(
    headers: DataFrame, files: DataFrame, servers: DataFrame
) -> DataFrame:
    """Validate each backup's restore command and list any failed checks in ``problems``."""
    set_header = struct("set_position", "database_name", "backup_type", "is_damaged")
    header_summary = (
        headers.groupBy(BACKUP_KEY)
        .agg(
            F.max(set_header).alias("chosen"),
            F.min("set_position").alias("first_position"),
        )
        .select(*BACKUP_KEY, "chosen.*", "first_position")
    )
    move_clause = commands.build_move_clause(
        "logical_name", "target_path", Quoting.VERBATIM
    )
    file_summary = (
        relocate_files(files, servers)
        .groupBy(BACKUP_KEY)
        .agg(
            count("*").alias("file_count"),
            bool_or(isnull("logical_name")).alias("unnamed_file"),
            bool_or(isnull("target_directory")).alias("no_directory"),
            bool_or(~right("target_directory", lit(1)).isin("/", "\\")).alias(
                "no_separator"
            ),
            F.sum(length(move_clause)).alias("clause_length"),
        )
    )
    has_header = col("set_position").isNotNull()
    prefix = commands.build_restore_prefix(
        "database_name", "backup_path", Quoting.VERBATIM
    )
    has_command = ~is_true(col("unnamed_file") | col("no_directory"))
    command_length = length(prefix) + zero_if_null("clause_length")
    checks = {
        "no_header": ~has_header,
        "no_database": has_header & isnull("database_name"),
        "several_sets": col("first_position") != col("set_position"),
        "not_full": has_header & ~is_true(is_type(FULL)),
        "damaged": col("is_damaged"),
        "striped": commands.parse_stripe_count("backup_path") > 1,
        "no_files": isnull("file_count"),
        "unnamed_file": col("unnamed_file"),
        "no_directory": col("no_directory"),
        "no_separator": col("no_separator"),
        "too_long": has_command & (command_length > commands.MAX_VERBATIM_LENGTH),
    }
    problems = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    return (
        header_summary.join(file_summary, BACKUP_KEY, "full")
        .select(*BACKUP_KEY, "database_name", problems.alias("problems"))
        .withColumn("is_ready", size("problems") == 0)
    )


def find_path_collisions(
    headers: DataFrame, files: DataFrame, servers: DataFrame
) -> DataFrame:
    """Find target paths that multiple files would share if a server restored all its databases."""
    path_key = ["server_name", "target_path"]
    return (
        _get_latest_backup_files(headers, files, servers)
        .filter(col("target_path").isNotNull())
        .withColumn("target_path", lower("target_path"))
        .groupBy(path_key)
        .agg(
            count("*").alias("file_count"),
            sort_array(collect_set("database_name")).alias("database_names"),
        )
        .filter(col("file_count") > 1)
    )


def compute_restore_capacity(
    headers: DataFrame, files: DataFrame, servers: DataFrame
) -> DataFrame:
    """Compute the disk space needed per target directory to restore all of a server's databases."""
    directory_key = ["server_name", "target_directory"]
    per_database = (
        _get_latest_backup_files(headers, files, servers, "size_bytes")
        .fillna("", ["target_directory"])
        .groupBy(*directory_key, "database_name")
        .agg(
            count("*").alias("file_count"),
            count_if(isnull("size_bytes")).alias("unsized_files"),
            F.sum(zero_if_null("size_bytes")).alias("required_bytes"),
        )
    )
    largest_first = struct(-col("required_bytes"), "database_name")
    return per_database.groupBy(directory_key).agg(
        count("*").alias("database_count"),
        *[
            F.sum(name).alias(name)
            for name in ("file_count", "unsized_files", "required_bytes")
        ],
        F.min(largest_first)["database_name"].alias("largest_database"),
    )


def detect_database_file_changes(headers: DataFrame, files: DataFrame) -> DataFrame:
    """Detect database files added, dropped, renamed or resized between consecutive full backups."""
    backup_files = files.select(
        *BACKUP_KEY, "file_id", "logical_name", "size_bytes"
    ).distinct()
    # A backup's file list only covers its first backup set.
    full_backups = (
        usable(set_catalog(headers), FULL)
        .filter(col("set_position") == 1)
        .join(files.select(BACKUP_KEY).distinct(), BACKUP_KEY, "left_semi")
        .select(*DATABASE_KEY, *AGE_ORDER, "backup_path")
    )
    backup_pairs = (
        scan(
            full_backups,
            DATABASE_KEY,
            AGE_ORDER,
            previous=running_max(struct(*AGE_ORDER, "backup_path")),
        )
        .filter(col("previous").isNotNull())
        .withColumn("previous_set_guid", col("previous.backup_set_guid"))
    )
    change_key = ["backup_set_guid", "file_id", *DATABASE_KEY, "previous_set_guid"]
    exploded_paths = posexplode(array("previous.backup_path", "backup_path"))
    exploded_pairs = backup_pairs.select(
        "backup_set_guid",
        *DATABASE_KEY,
        "previous_set_guid",
        exploded_paths.alias("side", "backup_path"),
    )
    file_metadata = struct("logical_name", "size_bytes")
    file_versions = (
        lookup_join(backup_files, exploded_pairs, BACKUP_KEY)
        .groupBy(change_key)
        .agg(
            F.max(when(col("side") == 0, file_metadata)).alias("old"),
            F.max(when(col("side") == 1, file_metadata)).alias("new"),
        )
    )
    change_kind = (
        when(isnull("old"), "added")
        .when(isnull("new"), "dropped")
        .when(~equal_null("old.logical_name", "new.logical_name"), "renamed")
        .when(~equal_null("old.size_bytes", "new.size_bytes"), "resized")
    )
    return file_versions.select(
        *change_key,
        change_kind.alias("change_kind"),
        col("old.logical_name").alias("old_name"),
        col("new.logical_name").alias("new_name"),
        col("old.size_bytes").alias("old_bytes"),
        col("new.size_bytes").alias("new_bytes"),
    ).filter(col("change_kind").isNotNull())


def list_required_encryption_keys(headers: DataFrame, files: DataFrame) -> DataFrame:
    """List the encryption keys that each server needs to restore its backups."""

    def select_thumbprints(df: DataFrame, column: str, key_use: str) -> DataFrame:
        return df.filter(col(column).isNotNull()).select(
            *BACKUP_KEY,
            lit(key_use).alias("key_use"),
            lower(F.hex(column)).alias("thumbprint"),
        )

    required_keys = (
        select_thumbprints(headers, "encryptor_thumbprint", "backup")
        .unionByName(select_thumbprints(files, "tde_thumbprint", "database"))
        .distinct()
    )
    finish_times = headers.groupBy(BACKUP_KEY).agg(
        F.max("backup_finish_date").alias("finished")
    )
    per_server = (
        required_keys.join(finish_times, BACKUP_KEY, "left")
        .groupBy("server_name", "key_use", "thumbprint")
        .agg(
            count("*").alias("backup_count"),
            F.max("finished").alias("last_backup_time"),
        )
    )
    server_counts = required_keys.groupBy("thumbprint").agg(
        count_distinct("server_name").alias("fleet_servers")
    )
    return lookup_join(per_server, server_counts, ["thumbprint"]).select(
        *per_server.columns, "fleet_servers"
    )


def _get_latest_backup_files(
    headers: DataFrame, files: DataFrame, servers: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the relocated files of each database's latest usable full backup set."""
    latest_sets = newest_per_database(usable(set_catalog(headers), FULL))
    relocated_files = relocate_files(files, servers, *extra_columns)
    return lookup_join(
        relocated_files, latest_sets.select(*BACKUP_KEY, "database_name"), BACKUP_KEY
    )
