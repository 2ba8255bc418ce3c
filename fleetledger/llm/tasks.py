"""Helpers for running NumPy and Arrow code on Spark partitions in chunks of a few megabytes."""

from __future__ import annotations

import io
import math
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetledger.llm.arrays import lengths_to_offsets, run_offsets
from fleetledger.llm.rows import get_passthrough_columns
from fleetledger.scratch import new_scratch_path
from fleetledger.sources.filesystem import FileSystem

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, np.ndarray | pa.Array | list]

CHUNK_SIZE = 2 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_VALUES_PER_SLAB = 2048
_contexts_with_code: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def split_batches(
    batches: Batches, size: int = CHUNK_SIZE, column: str = "text"
) -> Batches:
    """Split batches into chunks of under ``size`` bytes or elements of ``column``, plus one row."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = run_offsets(
            lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1] // size
        )
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield batch.slice(start, end - start)


def get_texts(batch: pa.RecordBatch | pa.Table) -> pa.StringArray:
    """Return the ``text`` column with nulls replaced by empty strings."""
    texts = batch["text"].cast(pa.string()).fill_null("")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def map_batches(
    df: DataFrame, map_fn: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``map_fn`` with ``mapInArrow``, making this library available on the workers.

    Sets the session's Arrow batch size limit to 4 MB unless one is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(
        _MAX_BATCH_BYTES_CONF, conf.get(_MAX_BATCH_BYTES_CONF, str(2 * CHUNK_SIZE))
    )
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _run_and_release_memory(map_fn, batches), schema
    )


def annotate(
    df: DataFrame,
    keep: Sequence[str],
    compute_columns: Callable[[pa.RecordBatch], Columns],
    fields_ddl: str,
    *,
    column: str = "text",
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Run ``compute_columns`` per chunk and return the ``keep`` and ``fields_ddl`` columns."""
    added_schema = StructType.fromDDL(fields_ddl)
    arrow_schema = to_arrow_schema(added_schema)
    passthrough = get_passthrough_columns(keep, added_schema.names)
    source = df.select(*dict.fromkeys([*passthrough, column]))

    def annotate_partition(batches: Batches) -> Batches:
        for chunk in split_batches(batches, chunk_size, column):
            values = compute_columns(chunk)
            added_columns = {
                field.name: pa.array(values[field.name], field.type)
                for field in arrow_schema
            }
            yield pa.record_batch(
                {name: chunk[name] for name in passthrough} | added_columns
            )

    return map_batches(
        source,
        annotate_partition,
        StructType([*(source.schema[name] for name in passthrough), *added_schema]),
    )


def sum_arrays(
    df: DataFrame,
    compute_arrays: Callable[[Batches], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of a fixed ``shape`` that ``compute_arrays`` yields for each partition.

    Each task computes a partial sum and shuffles it in fixed-size slabs, so the driver collects
    only one array regardless of the number of tasks.
    """

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for array in compute_arrays(batches):
            total += array
        flat = total.ravel()
        slabs = {
            offset: flat[offset : offset + _VALUES_PER_SLAB]
            for offset in range(0, flat.size, _VALUES_PER_SLAB)
        }
        yield _slabs_to_batch(
            {offset: slab for offset, slab in slabs.items() if slab.any()}
        )

    def merge_partial_sums(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, slab in zip(batch["at"].to_pylist(), batch["slab"]):
                totals[offset] = totals.get(offset, 0) + np.frombuffer(slab.as_py())
        yield _slabs_to_batch(totals)

    schema = "at long, slab binary"
    partial_sums = map_batches(df, sum_partition, schema).repartition("at")
    result = np.zeros(math.prod(shape))
    for offset, slab in map_batches(partial_sums, merge_partial_sums, schema).collect():
        result[offset : offset + _VALUES_PER_SLAB] = np.frombuffer(slab)
    return result.reshape(shape)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to Python workers and make Arrow share the system allocator with NumPy.

    Arrow's default allocator retains freed memory for the lifetime of a worker, so one job's peak
    usage would add to that of every later job. An environment variable is used because
    ``pa.set_memory_pool`` does not cover some Arrow operations, such as grouping. An existing
    setting in ``spark.executorEnv`` takes precedence.
    """
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    ship_code(spark)


def ship_code(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    sc = spark.sparkContext
    if sc in _contexts_with_code:
        return
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [(package, resources.files(package))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{new_scratch_path(spark, package)}.zip"
    fs = FileSystem(spark, path)
    fs.create_file(path, buffer.getvalue())
    sc.addPyFile(fs.absolute(path))
    _contexts_with_code.add(sc)


def _run_and_release_memory(
    map_fn: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    pool = pa.default_memory_pool()
    pool.release_unused()
    yield from map_fn(batches)
    pool.release_unused()


def _slabs_to_batch(slabs: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    payloads = pa.array([slab.tobytes() for slab in slabs.values()], pa.binary())
    return pa.record_batch({"at": pa.array(list(slabs), pa.int64()), "slab": payloads})
