"""Not-null, unique, foreign key and length constraints, which file storage does not enforce."""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from fleetledger.functions.basic import zero_if_null


class ConstraintViolation(RuntimeError):
    """Raised when stored rows violate a constraint that a job depends on."""


@dataclass(frozen=True)
class Rule:
    """Base class for a constraint on a single table column."""

    kind: ClassVar[str]
    table: str
    column: str

    @property
    def tables(self) -> tuple[str, ...]:
        """The names of the tables required to check this rule."""
        return (self.table,)

    def result(self, violation_count: Column) -> Column:
        """Build this rule's report row as a struct."""
        return struct(
            lit(self.kind).alias("rule"),
            lit(self.table).alias("table_name"),
            lit(self.column).alias("column_name"),
            zero_if_null(violation_count).cast("long").alias("n_rows"),
        )


@dataclass(frozen=True)
class NotNull(Rule):
    """The column must not be null."""

    kind = "not_null"

    def is_broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class MaxLength(Rule):
    """Values must not exceed ``limit`` characters, including whitespace."""

    kind = "length"
    limit: int

    def is_broken(self) -> Column:
        return length(self.column) > self.limit


@dataclass(frozen=True)
class Unique(Rule):
    """Values must be unique in each group defined by the ``within`` columns."""

    kind = "unique"
    within: tuple[str, ...] = ()

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the duplicate count ``n`` for each value, excluding its first occurrence."""
        by_value = tables[self.table].groupBy(*self.within, self.column)
        return by_value.agg((count("*") - 1).alias("n"))


@dataclass(frozen=True)
class References(Rule):
    """Foreign key: non-null values must exist in the ``target`` table's column of the same name."""

    kind = "reference"
    target: str
    within: tuple[str, ...] = ()

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table, self.target)

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the orphaned row count ``n`` for each value missing from the target table."""
        key = [*self.within, self.column]
        non_null = tables[self.table].filter(col(self.column).isNotNull())
        key_counts = non_null.groupBy(key).agg(count("*").alias("n"))
        return key_counts.join(
            tables[self.target].select(key).distinct(), key, "left_anti"
        )


_PER_SERVER = ("server_name",)

FLEET_RULES = (
    NotNull("run_history", "run_date"),
    NotNull("run_history", "run_time"),
    NotNull("run_history", "step_name"),
    NotNull("run_history", "sql_severity"),
    NotNull("run_history", "sql_message_id"),
    NotNull("run_history", "retries_attempted"),
    Unique("jobs", "job_id"),
    Unique("failures", "job_failure_id"),
    Unique("run_history", "instance_id", _PER_SERVER),
    Unique("failures", "instance_id", _PER_SERVER),
    Unique("job_snapshot", "job_id_guid", _PER_SERVER),
    References("failures", "job_id", "jobs"),
    References("run_history", "job_id_guid", "jobs", _PER_SERVER),
    References("job_snapshot", "category_id", "job_categories", _PER_SERVER),
    References("backup_files", "backup_path", "backup_headers", _PER_SERVER),
    MaxLength("job_snapshot", "job_name", 128),
    MaxLength("job_categories", "category_name", 100),
    MaxLength("run_history", "step_name", 128),
    MaxLength("failures", "job_failure_step_name", 250),
    MaxLength("jobs", "job_alert_send_email", 4000),
    MaxLength("backup_headers", "database_name", 50),
    MaxLength("backup_files", "logical_name", 128),
)


def check_constraints(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per rule with its violation count, including rules with no violations."""
    if not rules:
        raise ValueError("There must be at least one rule to check")
    reports = []
    row_level_results = defaultdict(list)
    for rule in rules:
        if isinstance(rule, (Unique, References)):
            reports.append(
                _aggregate_rule_results(
                    rule.violations(tables), [rule.result(F.sum("n"))]
                )
            )
        else:
            row_level_results[rule.table].append(
                rule.result(count_if(rule.is_broken()))
            )
    # Evaluate all row-level rules for a table in a single scan.
    reports += [
        _aggregate_rule_results(tables[table], results)
        for table, results in row_level_results.items()
    ]
    return functools.reduce(DataFrame.unionByName, reports)


def enforce_constraints(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> None:
    """Raise :class:`ConstraintViolation` if any rule is violated."""
    violation = check_constraints(tables, rules).filter(col("n_rows") > 0).first()
    if violation:
        raise ConstraintViolation(
            f"{violation.n_rows} rows of {violation.table_name} break the {violation.rule} rule "
            f"on {violation.column_name}"
        )


def _aggregate_rule_results(df: DataFrame, results: Sequence[Column]) -> DataFrame:
    return df.agg(array(*results).alias("results")).select(inline("results"))
