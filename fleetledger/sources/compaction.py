"""Compact tables that accumulate one directory per append into a few large files."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from fleetledger.sources.filesystem import FileSystem
from fleetledger.sources.store import Store, Table

_BYTES_PER_FILE = 256 << 20
# Tasks sort rows when writing a partitioned table, so those files are sized by row count.
_ROWS_PER_PARTITION_FILE = 1_000_000
_LARGE_PARTITION_ROWS = 20_000
_CHECKSUM_BUCKETS = 1024


@dataclass(frozen=True)
class CompactionResult:
    """A table's current rows and data file count, before and after compaction."""

    table: Table
    before: DataFrame
    after: DataFrame
    files_before: int
    files_after: int

    def differences(self) -> DataFrame:
        """Return rows whose occurrence counts differ, with the difference in ``changed_rows``.

        All rows are checksummed by bucket. Only rows in mismatched buckets are shuffled.
        """
        mismatches = _checksum(self.before) ^ _checksum(self.after)
        in_mismatched_bucket = _checksum_bucket(self.before).isin(
            sorted({bucket for bucket, *_ in mismatches})
        )
        before_df = self.before.filter(in_mismatched_bucket).withColumn("sign", lit(1))
        after_df = self.after.filter(in_mismatched_bucket).withColumn("sign", lit(-1))
        return (
            before_df.union(after_df)
            .groupBy(self.before.columns)
            .agg(F.abs(F.sum("sign")).alias("changed_rows"))
            .filter("changed_rows > 0")
        )


def compact(
    store: Store, current_dfs: Mapping[Table, DataFrame], clear: Iterable[Table] = ()
) -> list[CompactionResult]:
    """Rewrite tables from ``current_dfs`` and ``clear`` the tables that were merged into them.

    The new files are read back and validated before an atomic commit publishes them. Readers see
    either the old files or the new ones, and a failure before the commit leaves tables unchanged.
    """

    def count_files(table: Table) -> int:
        return len(store.read(table).inputFiles())

    def repartition_table(table: Table) -> DataFrame:
        if table.partition_by:
            return _repartition_for_compaction(
                current_dfs[table], store.read(table), table
            )
        size_bytes = sum(
            FileSystem(store.spark, path).size(path)
            for path in store.folders(table.name)
        )
        num_files = min(math.ceil(size_bytes / _BYTES_PER_FILE), files_before[table])
        return current_dfs[table].repartition(max(num_files, 1))

    def validate_checksum(table: Table, written_df: DataFrame) -> None:
        if _checksum(written_df) != _checksum(current_dfs[table].to(table.schema)):
            raise RuntimeError(f"Compaction would change the rows of {table.name}")

    files_before = {table: count_files(table) for table in current_dfs}
    replacements = {
        table: repartition_table(table) for table in current_dfs if store.has(table)
    }
    store.publish(
        replace=replacements, clear=clear, check=validate_checksum, arranged=True
    )
    return [
        CompactionResult(
            table,
            df.to(table.schema),
            store.read(table),
            files_before[table],
            count_files(table),
        )
        for table, df in current_dfs.items()
    ]


def _repartition_for_compaction(
    df: DataFrame, stored_df: DataFrame, table: Table
) -> DataFrame:
    """Reduce each table partition to a few write tasks, shuffling only the small partitions."""
    partition_col = col(table.partition_by)
    large_partitions = (
        stored_df.filter(partition_col.isNotNull())
        .select(partition_col.alias("value"), input_file_name().alias("file"))
        .groupBy("value")
        .agg(count("*").alias("size"), count_distinct("file").alias("files"))
        .filter(col("size") >= _LARGE_PARTITION_ROWS)
        .collect()
    )
    coalesced_dfs = [
        df.filter(partition_col == value).coalesce(
            min(math.ceil(num_rows / _ROWS_PER_PARTITION_FILE), num_files)
        )
        for value, num_rows, num_files in large_partitions
    ]
    small_partitions_df = df.filter(
        partition_col.isNull()
        | ~partition_col.isin([row.value for row in large_partitions])
    )
    # Spark runs a union in one task if every input has one partition. Add a zero-partition input.
    empty_df = df.sparkSession.range(0).drop("id").to(table.schema)
    dfs = [
        empty_df,
        *coalesced_dfs,
        small_partitions_df.hint("rebalance", table.partition_by),
    ]
    return functools.reduce(DataFrame.unionByName, dfs)


def _checksum(df: DataFrame) -> set[tuple]:
    """Return an order-independent checksum per bucket: its row count and two sums of row hashes."""
    hash_sums = [F.sum(_row_hash(df, seed).cast("decimal(28,0)")) for seed in (1, 2)]
    return set(
        map(
            tuple,
            df.groupBy(_checksum_bucket(df)).agg(count("*"), *hash_sums).collect(),
        )
    )


def _checksum_bucket(df: DataFrame) -> Column:
    return pmod(_row_hash(df, 1), _CHECKSUM_BUCKETS)


def _row_hash(df: DataFrame, seed: int) -> Column:
    return xxhash64(lit(seed), *df.columns, *map(isnull, df.columns))
