"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results that are reused or feed an iterative computation are written to Parquet. Unlike cached
data, they survive executor loss and give the optimizer accurate size statistics.
"""

from __future__ import annotations

import functools
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fleetledger.sources.filesystem import FileSystem

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors."""
    return f"{_get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    target_session: SparkSession | None = None,
    *,
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` to Parquet and read it back in ``target_session`` (default: its own session)."""
    spark = target_session or df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path, compression=compression)
    cleanup_paths = _scoped_folders.get()
    if cleanup_paths is not None:
        cleanup_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables written by :func:`materialize` inside the block.

    Long-running jobs wrap each unit of work in this scope and read only stored results afterwards.
    """
    cleanup_paths: list[str] = []
    token = _scoped_folders.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in cleanup_paths:
            FileSystem(spark, path).remove_tree(path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    return checkpoint_dir or _create_session_root(spark)


@functools.cache
def _create_session_root(spark: SparkSession) -> str:
    """Create a fallback checkpoint directory for the session on the default file system."""
    sc = spark.sparkContext
    temp_path = (
        f"{sc._jsc.hadoopConfiguration().get('hadoop.tmp.dir')}/{uuid.uuid4().hex}"
    )
    fs = FileSystem(spark, temp_path)
    root_dir = fs.absolute(temp_path)
    if root_dir.startswith("file:") and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    fs.create_session_folder(root_dir)
    return root_dir
