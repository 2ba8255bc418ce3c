"""Backup chain analysis: log chain gaps, recovery fork lineage and point-in-time restore plans.

A log backup covers the log sequence numbers (LSNs) from ``first_lsn`` (inclusive) to ``last_lsn``
(exclusive). The restore position is the ``last_lsn`` of the most recently applied backup set.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from fleetledger.analytics.backup_sets import (
    DIFFERENTIAL,
    FULL,
    LOG,
    is_type,
    newest_per_database,
    set_catalog,
    usable,
)
from fleetledger.functions import commands
from fleetledger.functions.basic import fill_template, is_true
from fleetledger.functions.clock import timestamp_literal
from fleetledger.operators.graphs import traverse_chains, find_roots
from fleetledger.operators.joins import lookup_join
from fleetledger.operators.restore import collect_move_clauses, relocate_files
from fleetledger.operators.sequences import (
    running_max,
    running_min,
    scan,
    top_per_key,
    total,
)
from fleetledger.schemas import BACKUP_KEY, DATABASE_KEY
from fleetledger.scratch import materialize

# Maximum number of files that a backup set can be striped across.
MAX_STRIPES = 64

_FINISH_DATE_COLUMN = "backup_finish_date"
_STEP_COLUMNS = [
    "backup_set_guid",
    "backup_type",
    "backup_path",
    "set_position",
    "last_lsn",
    _FINISH_DATE_COLUMN,
]


def find_log_chain_gaps(headers: DataFrame) -> DataFrame:
    """Find LSN ranges with no usable log backup, which a restore cannot roll forward through."""
    log_ranges = (
        _filter_usable_log_backups(set_catalog(headers))
        .groupBy(*DATABASE_KEY, "first_lsn")
        .agg(
            F.max(struct("last_lsn", _FINISH_DATE_COLUMN)).alias("reach"),
            F.min(_FINISH_DATE_COLUMN).alias("resumed_time"),
        )
    )
    return (
        scan(log_ranges, DATABASE_KEY, ["first_lsn"], covered=running_max("reach"))
        .filter(col("covered.last_lsn") < col("first_lsn"))
        .select(
            *DATABASE_KEY,
            col("covered.last_lsn").alias("gap_from_lsn"),
            col("first_lsn").alias("gap_to_lsn"),
            col(f"covered.{_FINISH_DATE_COLUMN}").alias("last_covered_time"),
            "resumed_time",
        )
    )


def build_fork_lineage(headers: DataFrame) -> DataFrame:
    """Return each recovery fork with its parent, root, depth and backup set count."""
    fork_id = col("recovery_fork_id")
    first_fork_id = col("first_recovery_fork_id")
    fork_references = headers.select(
        fork_id.alias("node"),
        when(first_fork_id != fork_id, first_fork_id).alias("parent"),
        "backup_set_guid",
    ).unionByName(headers.select(first_fork_id.alias("node")), allowMissingColumns=True)
    forks = (
        fork_references.filter(col("node").isNotNull())
        .groupBy("node")
        .agg(
            F.min("parent").alias("parent"),
            count_distinct("backup_set_guid").alias("backup_sets"),
        )
    )
    return (
        find_roots(forks)
        .join(forks.drop("parent"), "node")
        .select(
            col("node").alias("fork_id"),
            col("parent").alias("parent_fork_id"),
            col("root").alias("root_fork_id"),
            col("depth").cast("int"),
            "backup_sets",
        )
    )


def build_restore_chains(headers: DataFrame, target_time: datetime) -> DataFrame:
    """Return the backups that restore each database to ``target_time``, numbered by ``step_no``.

    A chain starts with the latest full backup and its latest differential as of that time, then
    greedily takes the applicable log backup with the highest ``last_lsn``. ``reaches_target`` is
    false if the log chain ends before the target time.
    """
    backup_sets = materialize(
        set_catalog(headers, "differential_base_guid").filter("is_usable")
    )
    base_backups = materialize(_select_base_backups(backup_sets, target_time))
    positions = materialize(_build_log_restore_positions(backup_sets, base_backups))
    visited = materialize(
        positions.join(
            traverse_chains(positions, DATABASE_KEY),
            [*DATABASE_KEY, "node"],
            "left_semi",
        )
    )
    reaches_target = is_true(
        col(f"step.{_FINISH_DATE_COLUMN}") >= timestamp_literal(target_time)
    )
    chain_ends = (
        visited.filter(reaches_target | isnull("step"))
        .groupBy(DATABASE_KEY)
        .agg(
            F.min("node").alias("last_node"),
            min_by(reaches_target, "node").alias("reaches_target"),
        )
    )
    base_steps = base_backups.select(
        *DATABASE_KEY, posexplode("steps").alias("phase", "step")
    )
    log_steps = visited.select(*DATABASE_KEY, lit(2).alias("phase"), "node", "step")
    candidate_steps = base_steps.unionByName(log_steps, allowMissingColumns=True)
    steps = lookup_join(candidate_steps, chain_ends, DATABASE_KEY).filter(
        col("step").isNotNull() & ~is_true(col("node") > col("last_node"))
    )
    return scan(
        steps, DATABASE_KEY, ["phase", "node"], earlier_steps=total(lit(1))
    ).select(
        *DATABASE_KEY,
        (col("earlier_steps") + 1).cast("int").alias("step_no"),
        "step.*",
        "reaches_target",
    )


def build_restore_script(
    headers: DataFrame, files: DataFrame, servers: DataFrame, target_time: datetime
) -> DataFrame:
    """Build the ``statement`` for each step of :func:`build_restore_chains`, listing all stripes.

    The first statement replaces the database and moves every file. If that cannot be done safely,
    all statements in the chain are null and ``problem`` gives the reason:

    * ``not_first_set``: the set is not the first in its backup, and only the first has a file list;
    * ``no_file_list``: the backup lists no files;
    * ``unplaceable_file``: a file has no name, or the server has no target directory for it;
    * ``too_many_stripes``: a backup set has more stripes than a restore can read.

    Only the log backup that reaches the target time uses ``RECOVERY``, so an incomplete restore
    can be resumed.
    """
    device = fill_template(
        commands.DEVICE_TEMPLATE, path=commands.escape_literal("backup_path")
    )
    stripes = headers.select("backup_set_guid", "backup_path").dropna().distinct()
    devices = (
        top_per_key(
            stripes, ["backup_set_guid"], ["backup_path"], MAX_STRIPES + 1, "stripe"
        )
        .groupBy("backup_set_guid")
        .agg(sort_array(collect_list(device)).alias("devices"))
    )
    move_clauses = collect_move_clauses(relocate_files(files, servers))
    steps = build_restore_chains(headers, target_time).join(devices, "backup_set_guid")
    steps_with_moves = materialize(lookup_join(steps, move_clauses, BACKUP_KEY, "left"))
    problem = (
        when(is_type(FULL) & (col("set_position") != 1), "not_first_set")
        .when(is_type(FULL) & col("file_count").isNull(), "no_file_list")
        .when(is_type(FULL) & col("move_clauses").isNull(), "unplaceable_file")
        .when(size("devices") > MAX_STRIPES, "too_many_stripes")
    )
    problems = steps_with_moves.groupBy(DATABASE_KEY).agg(
        F.min(problem).alias("problem")
    )

    stopat_clause = (
        f"STOPAT = N'{target_time.isoformat(timespec='milliseconds')}', RECOVERY"
    )
    statement = fill_template(
        commands.CHAIN_STEP_TEMPLATE,
        subject=when(is_type(LOG), "LOG").otherwise("DATABASE"),
        database=commands.quote_identifier("database_name"),
        devices=array_join("devices", ", "),
        position=col("set_position"),
        options=(
            when(is_type(FULL), concat(lit("REPLACE, NORECOVERY"), "move_clauses"))
            .when(
                is_type(LOG)
                & (col(_FINISH_DATE_COLUMN) >= timestamp_literal(target_time)),
                stopat_clause,
            )
            .otherwise("NORECOVERY")
        ),
    )
    return lookup_join(steps_with_moves, problems, DATABASE_KEY).select(
        *DATABASE_KEY,
        "step_no",
        when(col("problem").isNull(), statement).alias("statement"),
        "reaches_target",
        "problem",
    )


def _filter_usable_log_backups(backup_sets: DataFrame) -> DataFrame:
    return usable(backup_sets, LOG).filter(col("first_lsn") < col("last_lsn"))


def _select_base_backups(backup_sets: DataFrame, target_time: datetime) -> DataFrame:
    """Return each database's full and nullable differential ``steps`` and the resulting LSN."""
    completed = backup_sets.filter(
        col(_FINISH_DATE_COLUMN) <= timestamp_literal(target_time)
    ).withColumn("step", struct(*_STEP_COLUMNS))
    full_backups = newest_per_database(usable(completed, FULL)).select(
        *DATABASE_KEY,
        col("backup_set_guid").alias("differential_base_guid"),
        col("step").alias("full"),
    )
    join_keys = [*DATABASE_KEY, "differential_base_guid"]
    matching_diffs = lookup_join(
        usable(completed, DIFFERENTIAL), full_backups, join_keys, "left_semi"
    )
    latest_diffs = newest_per_database(matching_diffs).select(*DATABASE_KEY, "step")
    return full_backups.join(latest_diffs, DATABASE_KEY, "left").select(
        *DATABASE_KEY,
        array("full", "step").alias("steps"),
        coalesce("step.last_lsn", "full.last_lsn").alias("base_lsn"),
    )


def _build_log_restore_positions(
    backup_sets: DataFrame, base_backups: DataFrame
) -> DataFrame:
    """Return every possible restore position (LSN) with the log ``step`` to apply next.

    A position that no log backup spans is marked ``is_start``, because a restore that gets that
    far cannot skip it. In a chain without overlapping logs, this applies to every position.
    """
    logs = lookup_join(
        _filter_usable_log_backups(backup_sets), base_backups, DATABASE_KEY
    ).filter(col("last_lsn") > col("base_lsn"))
    ranked_step = struct(
        (-col("last_lsn")).alias("rank"), struct(*_STEP_COLUMNS).alias("step")
    )
    candidate_steps = logs.select(
        *DATABASE_KEY,
        greatest("first_lsn", "base_lsn").alias("node"),
        ranked_step.alias("offer"),
    )
    positions = logs.select(*DATABASE_KEY, col("last_lsn").alias("node")).unionByName(
        base_backups.select(*DATABASE_KEY, col("base_lsn").alias("node"))
    )
    lsn_nodes = (
        candidate_steps.unionByName(positions, allowMissingColumns=True)
        .groupBy(*DATABASE_KEY, "node")
        .agg(
            F.min("offer").alias("offer"), bool_or(isnull("offer")).alias("is_position")
        )
    )
    best_step = least("offer", "earlier_offer")["step"]
    return (
        scan(lsn_nodes, DATABASE_KEY, ["node"], earlier_offer=running_min("offer"))
        .filter("is_position")
        .withColumn("step", when(best_step["last_lsn"] > col("node"), best_step))
        .select(
            *DATABASE_KEY,
            "node",
            "step",
            col("step.last_lsn").alias("next"),
            (~is_true(col("earlier_offer.step.last_lsn") > col("node"))).alias(
                "is_start"
            ),
        )
    )
