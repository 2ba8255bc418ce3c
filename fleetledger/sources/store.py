"""Versioned Parquet tables with atomic multi-table commits.

Spark cannot overwrite a directory that it is reading, and a job can fail between two writes. Data
is therefore always written to a new directory, followed by a versioned JSON manifest that lists
each table's directories. Readers ignore unlisted directories. Published data is never deleted.
"""

from __future__ import annotations

import functools
import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetledger.concurrency import run_concurrently
from fleetledger.scratch import new_scratch_path
from fleetledger.sources.filesystem import FileSystem
from fleetledger.sources.tables import lowercase_guids

_BATCH_DIR_PREFIX = "batch=v"


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema and optional partition column."""

    name: str
    schema: StructType = field(compare=False)
    partition_by: str | None = None


class Store:
    """A snapshot of the tables under a root directory at open time, plus this instance's commits.

    Only one writer is supported at a time: publishing raises ``FileExistsError`` if another writer
    has committed since the store was opened. Readers need no coordination.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        manifest_path = self._files.last_match(f"{self.root}/_versions/*.json")
        manifest = (
            json.loads(self._files.read_text(manifest_path)) if manifest_path else {}
        )
        self.version: int = manifest.get("version", 0)
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self._marks: dict[str, str | int] = manifest.get("marks", {})

    def has(self, table: Table) -> bool:
        """Return whether the table has any published directories."""
        return table.name in self._folders

    def folders(self, name: str) -> list[str]:
        """Return the data directories of the named table."""
        # Managed directories are recorded as relative paths so that the root can be relocated.
        return [
            (
                f"{self.root}/{name}/{entry}"
                if entry.startswith(_BATCH_DIR_PREFIX)
                else entry
            )
            for entry in self._folders.get(name, [])
        ]

    def mark(self, name: str) -> str | int | None:
        """Return a progress marker, such as the last published batch ID."""
        return self._marks.get(name)

    def read(self, table: Table) -> DataFrame:
        """Read the table's published rows. Later commits do not affect the returned DataFrame."""
        table_dir = f"{self.root}/{table.name}/"
        paths = self.folders(table.name)
        managed_paths = [path for path in paths if path.startswith(table_dir)]
        external_paths = [path for path in paths if not path.startswith(table_dir)]
        dfs = [lowercase_guids(self._scan(table, path)) for path in external_paths]
        if managed_paths:
            dfs.append(self._scan(table, *managed_paths, basePath=table_dir))
        if not dfs:
            return self.spark.range(0).limit(0).to(table.schema)
        return functools.reduce(DataFrame.unionByName, dfs)

    def publish(
        self,
        *,
        append: Mapping[Table, DataFrame] | None = None,
        replace: Mapping[Table, DataFrame] | None = None,
        clear: Iterable[Table] = (),
        marks: Mapping[str, str | int] | None = None,
        check: Callable[[Table, DataFrame], None] | None = None,
        arranged: bool = False,
    ) -> None:
        """Write the DataFrames, then atomically commit all changes and progress markers.

        An empty append is a no-op, and no version is created if nothing changed. ``check`` receives
        each replacement as read back from storage, and can abort the commit by raising. Rows are
        shuffled by their table's partition column unless ``arranged`` indicates they already are.
        """
        append, replace = append or {}, replace or {}
        batch_dir = f"{_BATCH_DIR_PREFIX}{self.version + 1}-{uuid.uuid4().hex[:12]}"

        def write_table(table: Table) -> tuple[str, list[str]]:
            path = f"{self.root}/{table.name}/{batch_dir}"
            if table in replace:
                _write_parquet(replace[table], table, path, arranged)
                if check:
                    check(table, self._scan(table, path))
                return table.name, [batch_dir]
            _write_parquet(append[table], table, path, arranged)
            existing_dirs = self._folders.get(table.name, [])
            if self._scan(table, path).isEmpty():
                self._files.remove_tree(path)
                return table.name, existing_dirs
            return table.name, [*existing_dirs, batch_dir]

        updates = dict(run_concurrently(self.spark, write_table, [*replace, *append]))
        self._commit({table.name: [] for table in clear} | updates, marks or {})

    def adopt(self, paths: Mapping[Table, str]) -> None:
        """Register existing Parquet tables in an empty store without copying or modifying them."""
        if self.version:
            raise ValueError(f"{self.root} already holds tables")
        dirs_by_table = {
            table.name: [FileSystem(self.spark, path).absolute(path)]
            for table, path in paths.items()
        }
        self._commit(dirs_by_table, {})

    def unused_folders(self) -> list[str]:
        """List directories orphaned by replacements or interrupted writes, for retention cleanup.

        Directories of later versions are excluded, since a writer may be about to commit them.
        """
        referenced_paths = {
            path for name in self._folders for path in self.folders(name)
        }
        return [
            path
            for path in self._files.matches(f"{self.root}/*/{_BATCH_DIR_PREFIX}*")
            if path not in referenced_paths
            and int(path.split(_BATCH_DIR_PREFIX)[-1].split("-")[0]) <= self.version
        ]

    def _scan(self, table: Table, *paths: str, **options: str) -> DataFrame:
        reader = self.spark.read.schema(table.schema).options(**options)
        return reader.parquet(*paths).to(table.schema)

    def _commit(
        self, updates: Mapping[str, list[str]], marks: Mapping[str, str | int]
    ) -> None:
        dirs_by_table = {
            name: paths for name, paths in {**self._folders, **updates}.items() if paths
        }
        marks = {**self._marks, **marks}
        if (dirs_by_table, marks) == (self._folders, self._marks):
            return
        version = self.version + 1
        manifest = json.dumps(
            {"version": version, "folders": dirs_by_table, "marks": marks}, indent=1
        )
        self._files.create_text(f"{self.root}/_versions/{version:012d}.json", manifest)
        self.version, self._folders, self._marks = version, dirs_by_table, marks


def publish_result(df: DataFrame, root: str | None, name: str) -> DataFrame:
    """Publish a DataFrame as the new version of a result table and read it back.

    If no ``root`` is given, the table is written to a new scratch directory.
    """
    spark = df.sparkSession
    store = Store(spark, root or new_scratch_path(spark, name))
    table = Table(name, df.schema.toNullable())
    store.publish(replace={table: df})
    return store.read(table)


def read_result(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current version of a table written by :func:`publish_result`."""
    paths = Store(spark, root).folders(name)
    if not paths:
        raise FileNotFoundError(f"{root} holds no table {name!r}")
    return spark.read.parquet(*paths)


def _write_parquet(df: DataFrame, table: Table, path: str, arranged: bool) -> None:
    if missing := set(table.schema.names).difference(df.columns):
        raise ValueError(f"Rows for {table.name} lack the columns {sorted(missing)}")
    df = df.to(table.schema)
    if table.partition_by and not arranged:
        # Unlike a repartition, a rebalance splits a skewed partition across several tasks.
        df = df.hint("rebalance", table.partition_by)
    df.write.parquet(path, partitionBy=table.partition_by, compression="zstd")
