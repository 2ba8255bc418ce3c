"""Rank shingles across the corpus, rarest first, and count each document's shingles by rank.

A shingle's *rank* is its document frequency, with ties broken by the lowest row ID containing it.
Shingles of equal rank are interchangeable, so only a count per rank is kept for each document.

Every shingle is counted. Shingles are shuffled as packed lists of 40-bit keys, in buckets of a few
million. A key collision within a bucket merges two shingles, which can only add candidates.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline

from fleetledger.llm import arrays, tasks
from fleetledger.llm.incidence import IncidenceMatrix

#: Maximum number of hot shingles to salt. Their ranks are broadcast, at 24 bytes each.
MAX_HOT_SHINGLES = 100_000
# Fewer buckets mean fewer copies of each row ID to shuffle. Buckets are sorted in smaller ranges.
_SHINGLES_PER_BUCKET = 8_000_000
_SHINGLES_PER_SORT = 500_000
_ROWS_PER_BATCH = 50_000
_KEY_BYTES = 5
_KEY_MASK = np.uint64(256**_KEY_BYTES - 1)
# Minimum document frequencies, within a chunk and across the corpus, for a shingle to be hot.
_HOT_IN_CHUNK, _HOT_IN_CORPUS = 4, 1000


def compute_shingle_profiles(texts: DataFrame, width: int) -> DataFrame:
    """Compute each document's shingle count (``n_shingles``) and shingle set hash (``set_hash``).

    Expects ``row``, ``doc_id`` and ``text`` columns. Shingles that are frequent within a chunk are
    listed in ``frequent`` on the chunk's first row that contains them.
    """

    def profile_chunk(chunk: pa.RecordBatch) -> tasks.Columns:
        matrix = IncidenceMatrix.of(tasks.get_texts(chunk), width)
        keys = _get_shingle_keys(matrix)
        unique_keys, counts = np.unique(keys, return_counts=True)
        unique_keys = unique_keys[counts >= _HOT_IN_CHUNK]
        counts = counts[counts >= _HOT_IN_CHUNK]
        indices = np.flatnonzero(pc.is_in(keys, value_set=pa.array(unique_keys)))
        first_indices = indices[np.unique(keys[indices], return_index=True)[1]]
        order = np.argsort(first_indices)
        frequent_shingles = pa.record_batch(
            {"key": unique_keys[order], "holders": counts[order]}
        )
        offsets = np.searchsorted(first_indices[order], matrix.offsets)
        return {
            "n_shingles": matrix.sizes,
            "set_hash": arrays.row_sums(matrix.shingles.view(np.int64), matrix.offsets),
            "frequent": arrays.to_list_array(
                frequent_shingles.to_struct_array(), offsets
            ),
        }

    fields = "n_shingles long, set_hash long, frequent array<struct<key: long, holders: long>>"
    return tasks.annotate(texts, ["row", "doc_id"], profile_chunk, fields)


def count_shared_shingles_by_rank(
    texts: DataFrame, profiles: DataFrame, width: int
) -> DataFrame:
    """Return partial shingle counts ``n`` per ``row`` and rank (``holders``, ``leader``).

    Shingles found in only one row are excluded. To avoid skew, hot shingles are salted by row ID
    across all buckets and use the rank derived from :func:`compute_shingle_profiles`.
    """
    total_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    sc = texts.sparkSession.sparkContext
    n_buckets = max(
        sc.defaultParallelism, math.ceil(total_shingles / _SHINGLES_PER_BUCKET)
    )
    hot_broadcast = sc.broadcast(_HotShingles.among(profiles))

    def bucket_shingles(batches: tasks.Batches) -> tasks.Batches:
        for chunk in tasks.split_batches(batches):
            matrix = IncidenceMatrix.of(tasks.get_texts(chunk), width)
            yield _pack(matrix, chunk["row"].to_numpy(), n_buckets, hot_broadcast.value)

    def rank_partition(batches: tasks.Batches) -> tasks.Batches:
        if packed_batches := list(batches):
            yield from _rank_bucket(packed_batches, hot_broadcast.value).sort_by(
                "row"
            ).to_batches(_ROWS_PER_BATCH)

    schema = "bucket int, keys binary, rows array<long>, sizes array<int>"
    packed_df = tasks.map_batches(texts.select("row", "text"), bucket_shingles, schema)
    partitioned_df = packed_df.repartitionById(n_buckets, "bucket")
    return tasks.map_batches(
        partitioned_df, rank_partition, "row long, holders long, leader long, n long"
    )


@dataclass(frozen=True)
class _HotShingles:
    keys: np.ndarray
    holders: np.ndarray
    leaders: np.ndarray

    @classmethod
    def among(cls, profiles: DataFrame) -> _HotShingles:
        top_shingles = (
            profiles.select("row", inline("frequent"))
            .groupBy("key")
            .agg(F.sum("holders").alias("holders"), F.min("row").alias("leader"))
            .filter(col("holders") >= _HOT_IN_CORPUS)
            .orderBy(desc("holders"), "key")
            .take(MAX_HOT_SHINGLES)
        )
        return cls(*np.array(top_shingles, np.int64).reshape(-1, 3).T.copy())

    def places_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in this table, or -1 if it is absent."""
        return pc.index_in(keys, value_set=pa.array(self.keys)).fill_null(-1).to_numpy()


def _get_shingle_keys(matrix: IncidenceMatrix) -> np.ndarray:
    return (matrix.shingles & _KEY_MASK).view(np.int64)


def _pack(
    matrix: IncidenceMatrix,
    rows: np.ndarray,
    n_buckets: int,
    hot_shingles: _HotShingles,
) -> pa.RecordBatch:
    """Pack shingle keys and their run-length encoded row IDs into one record per bucket."""
    keys = _get_shingle_keys(matrix)
    row_ids = np.repeat(rows, matrix.sizes)
    high_bits = (matrix.shingles >> np.uint64(8 * _KEY_BYTES)).view(np.int64)
    bucket_ids = (high_bits + row_ids * (hot_shingles.places_of(keys) >= 0)) % n_buckets
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable")
    bucket_ids = bucket_ids[order]
    keys = keys[order]
    row_ids = row_ids[order]

    bucket_offsets = arrays.run_offsets(bucket_ids)
    run_offsets = arrays.run_offsets(row_ids + bucket_ids)
    bucket_run_offsets = np.searchsorted(run_offsets, bucket_offsets)
    key_bytes = keys.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].ravel()
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_offsets[:-1]].astype(np.int32),
            "keys": arrays.to_string_array(
                key_bytes, bucket_offsets * _KEY_BYTES, pa.binary()
            ),
            "rows": arrays.to_list_array(row_ids[run_offsets[:-1]], bucket_run_offsets),
            "sizes": arrays.to_list_array(
                np.diff(run_offsets).astype(np.int32), bucket_run_offsets
            ),
        }
    )


def _rank_bucket(
    packed_batches: list[pa.RecordBatch], hot_shingles: _HotShingles
) -> pa.Table:
    n_shingles = sum(batch["keys"].nbytes for batch in packed_batches) / _KEY_BYTES
    n_ranges = max(math.ceil(n_shingles / _SHINGLES_PER_SORT), 1)
    counts = (
        _count_ranks(*_unpack_key_range(packed_batches, i, n_ranges), hot_shingles)
        for i in range(n_ranges)
    )
    return functools.reduce(
        lambda *tables: _sum_partial_counts(pa.concat_tables(tables)), counts
    )


def _unpack_key_range(
    packed_batches: list[pa.RecordBatch], range_index: int, n_ranges: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the keys and their row IDs for one key range of a bucket."""
    is_in_range = np.arange(256) % n_ranges == range_index
    keys, rows = [], []
    for batch in packed_batches:
        key_bytes = arrays.from_string_array(batch["keys"].cast(pa.binary()))[
            0
        ].reshape(-1, _KEY_BYTES)
        indices = np.flatnonzero(is_in_range[key_bytes[:, 0]])
        keys.append(
            np.pad(key_bytes[indices], ((0, 0), (0, 8 - _KEY_BYTES)))
            .view("<i8")
            .ravel()
        )
        run_offsets = np.searchsorted(
            indices, arrays.lengths_to_offsets(batch["sizes"].flatten().to_numpy())
        )
        rows.append(np.repeat(batch["rows"].flatten().to_numpy(), np.diff(run_offsets)))
    return np.concatenate(keys), np.concatenate(rows)


def _count_ranks(
    keys: np.ndarray, rows: np.ndarray, hot_shingles: _HotShingles
) -> pa.Table:
    order = np.argsort(keys)
    keys, rows = keys[order], rows[order]
    run_offsets = arrays.run_offsets(keys)
    local_counts = np.diff(run_offsets)
    doc_freqs = local_counts.copy()
    min_row_ids = np.minimum.reduceat(rows, run_offsets[:-1])
    indices = hot_shingles.places_of(keys[run_offsets[:-1]])
    is_hot = indices >= 0
    doc_freqs[is_hot], min_row_ids[is_hot] = (
        hot_shingles.holders[indices[is_hot]],
        hot_shingles.leaders[indices[is_hot]],
    )

    is_shared = doc_freqs > 1
    entries = pa.table(
        {
            "row": rows[np.repeat(is_shared, local_counts)],
            "holders": np.repeat(doc_freqs[is_shared], local_counts[is_shared]),
            "leader": np.repeat(min_row_ids[is_shared], local_counts[is_shared]),
            "n": np.ones(local_counts[is_shared].sum(), np.int64),
        }
    )
    return _sum_partial_counts(entries)


def _sum_partial_counts(counts: pa.Table) -> pa.Table:
    totals = counts.group_by(counts.column_names[:-1], use_threads=False).aggregate(
        [("n", "sum")]
    )
    return totals.rename_columns({"n_sum": "n"}).select(counts.column_names)
