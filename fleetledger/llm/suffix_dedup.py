"""Exact substring deduplication of a corpus using a distributed suffix array.

Suffixes are range-partitioned by key (their leading bytes) using sampled boundaries, and each
bucket is sorted by one task (see :mod:`fleetledger.llm.suffixes`). The result is exact because
comparisons use raw bytes rather than hashes, and sampling only affects partitioning.

Hot keys, which are frequent enough to fill a bucket, are split to avoid skew. Each window anchored
at a hot key becomes a separate suffix, partitioned by its full content. Windows equal to a boundary
value are salted across the adjacent buckets and then deduplicated across the boundary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    octet_length,
    rank,
    size,
    sort_array,
    substr,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetledger.functions.basic import zero_if_null
from fleetledger.llm import arrays, suffixes, tasks
from fleetledger.llm.rows import (
    join_findings,
    get_shuffle_partitions,
    with_results,
    with_row_key,
)
from fleetledger.llm.suffixes import KEY_BYTES, SPAN_SCHEMA, SUFFIX_SCHEMA
from fleetledger.scratch import materialize

_DOCUMENT_KEY = ["id", "tag"]
_ROUTED_SUFFIX_SCHEMA = SUFFIX_SCHEMA.append(pa.field("on_boundary", pa.bool_()))
_FINDINGS_SCHEMA = SPAN_SCHEMA.append(pa.field("boundary", pa.binary()))
_SAMPLES_PER_BUCKET = 32
# Keep one in this many suffixes from the sampled documents.
_DOWNSAMPLING_FACTOR = 64
_BUFFER_BYTES = 16 << 20
_HOT_SUFFIXES_PER_STEP = 2048


def remove_duplicate_substrings(
    documents: DataFrame,
    *,
    min_bytes: int = 100,
    bucket_size: int = 150_000,
    max_buckets: int = 16_384,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove duplicate substrings from a corpus, keeping the first occurrence.

    Each output row has ``n_bytes``, ``n_removed``, ``removed`` spans, ``kept_bytes`` and ``text``.

    A byte of the UTF-8 text is removed if it is part of a substring of length ``min_bytes`` that
    also occurs earlier, either in a document with a smaller ``doc_id`` or in the same document.
    Spans are maximal and end-exclusive. In ``text``, partially removed characters become U+FFFD.

    Null text is treated as empty, and long texts are never truncated. Rows with the same ``doc_id``
    and text count as one document and share a result. Other ``doc_id`` ties are broken by a hash of
    the text, and null ids sort last. Empty input produces empty output.

    Each task sorts about ``bucket_size`` suffixes, using about 1 KB of memory per suffix.
    ``max_buckets`` limits the sample size and the number of boundaries. A corpus that needs more
    buckets is sorted in multiple passes, each covering one hash partition of the suffix keys.
    """
    if not KEY_BYTES <= min_bytes <= 2000:
        raise ValueError(f"min_bytes must be from {KEY_BYTES} to 2000")
    keyed = with_row_key(documents, keep)
    texts = keyed.select(*_DOCUMENT_KEY, "text")
    corpus_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    estimated_suffixes = 2 * corpus_bytes / (min_bytes - KEY_BYTES + 2)
    num_passes = math.ceil(estimated_suffixes / bucket_size / max_buckets)
    num_buckets = max(
        math.ceil(estimated_suffixes / num_passes / bucket_size),
        get_shuffle_partitions(documents),
    )
    sample_rate = (
        _SAMPLES_PER_BUCKET
        * min(num_buckets, max_buckets)
        * num_passes
        / estimated_suffixes
    )

    findings = None
    for pass_index in range(num_passes):
        hash_pass = _HashPartitionPass(min_bytes, pass_index, num_passes)
        boundaries = _BucketBoundaries.sample(texts, hash_pass, sample_rate)
        spans = materialize(_sort_buckets(texts, hash_pass, boundaries))
        findings = spans if findings is None else findings.union(spans)
    removals = _merge_overlapping_spans(_compare_across_boundaries(findings))
    return _remove_spans(
        join_findings(keyed, removals, _DOCUMENT_KEY, elements=size("starts"))
    )


@dataclass(frozen=True)
class _HashPartitionPass:
    """A pass over the suffixes whose key hash modulo ``count`` equals ``number``."""

    window: int
    number: int
    count: int

    def read(self, batches: tasks.Batches) -> Iterator[pa.Table]:
        """Yield a partition's suffixes for this pass, in tables of about :data:`_BUFFER_BYTES`."""
        buffered, buffered_bytes = [], 0
        for batch in batches:
            for table in suffixes.iter_anchored_suffixes(
                batch, tasks.get_texts(batch), self.window
            ):
                buffered.append(self._own(table))
                buffered_bytes += buffered[-1].nbytes
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.concat_tables(buffered).combine_chunks()
                    buffered, buffered_bytes = [], 0
        if buffered:
            yield pa.concat_tables(buffered).combine_chunks()

    def _own(self, table: pa.Table) -> pa.Table:
        if self.count == 1:
            return table
        key_halves = suffixes.get_leading_bytes(table, KEY_BYTES).view(np.uint64)
        hashes = arrays.splitmix64(
            arrays.splitmix64(key_halves[::2]) + key_halves[1::2]
        )
        return table.filter(hashes % np.uint64(self.count) == self.number)


@dataclass(frozen=True)
class _BucketBoundaries:
    """Range partition boundaries. Buckets of anchored suffixes precede those of hot-key windows."""

    keys: np.ndarray
    hot_keys: np.ndarray
    windows: np.ndarray

    @classmethod
    def sample(
        cls, texts: DataFrame, hash_pass: _HashPartitionPass, rate: float
    ) -> _BucketBoundaries:
        """Sample a fraction ``rate`` of the suffixes and use their quantiles as boundaries."""
        doc_fraction = min(rate * _DOWNSAMPLING_FACTOR, 1.0)

        def downsample(batches: tasks.Batches) -> tasks.Batches:
            for table in hash_pass.read(batches):
                distinct, _ = suffixes.deduplicate_suffixes(table)
                yield from distinct.filter(
                    _deterministic_uniforms(distinct) < rate / doc_fraction
                ).to_batches()

        sampled = tasks.map_batches(
            texts.sample(doc_fraction, seed=0),
            downsample,
            from_arrow_schema(SUFFIX_SCHEMA),
        )
        sample = pa.Table.from_pylist(
            [row.asDict() for row in sampled.collect()], SUFFIX_SCHEMA
        )
        keys = suffixes.get_leading_bytes(sample, KEY_BYTES)
        distinct_keys, counts = np.unique(keys, return_counts=True)
        hot_keys = distinct_keys[counts >= _SAMPLES_PER_BUCKET]
        is_hot = np.isin(keys, hot_keys)

        # Sample one window per hot suffix, weighted by the number of windows anchored there.
        hot_suffixes = sample.filter(is_hot)
        weights = suffixes.count_anchored_windows(hot_suffixes, hash_pass.window)
        shifts = np.random.default_rng(0).integers(weights)
        windows = suffixes.extract_window_suffixes(
            hot_suffixes, np.arange(len(hot_suffixes)), shifts, hash_pass.window
        )
        return cls(
            _weighted_quantiles(
                keys[~is_hot], np.ones(len(sample) - len(hot_suffixes), np.int64)
            ),
            hot_keys,
            _weighted_quantiles(
                suffixes.get_leading_bytes(windows, hash_pass.window), weights
            ),
        )

    @property
    def buckets(self) -> int:
        return len(self.keys) + len(self.windows) + 2

    def deal(self, table: pa.Table, window_size: int) -> tasks.Batches:
        """Deduplicate suffixes map-side, then assign buckets and serialize them for the shuffle."""
        table, duplicate_spans = suffixes.deduplicate_suffixes(table)
        keys = suffixes.get_leading_bytes(table, KEY_BYTES)
        is_hot = np.isin(keys, self.hot_keys)
        bucket_ids = np.searchsorted(self.keys, keys[~is_hot])
        yield self._pack(
            table.filter(~is_hot),
            bucket_ids,
            np.zeros(len(bucket_ids), bool),
            duplicate_spans,
        )

        hot_suffixes = table.filter(is_hot)
        for chunk_start in range(0, len(hot_suffixes), _HOT_SUFFIXES_PER_STEP):
            chunk = hot_suffixes.slice(chunk_start, _HOT_SUFFIXES_PER_STEP)
            counts = suffixes.count_anchored_windows(chunk, window_size)
            rows = np.repeat(np.arange(len(chunk)), counts)
            shifts = arrays.concat_ranges(0 * counts, counts)
            windows = suffixes.extract_window_suffixes(chunk, rows, shifts, window_size)
            chunk, duplicate_spans = suffixes.deduplicate_suffixes(windows)
            window_keys = suffixes.get_leading_bytes(chunk, window_size)
            low, high = (
                np.searchsorted(self.windows, window_keys, side)
                for side in ("left", "right")
            )
            bucket_ids = low + (
                _deterministic_uniforms(chunk) * (high - low + 1)
            ).astype(np.int64)
            yield self._pack(
                chunk, len(self.keys) + 1 + bucket_ids, high > low, duplicate_spans
            )

    def _pack(
        self,
        table: pa.Table,
        bucket_ids: np.ndarray,
        on_boundary: np.ndarray,
        duplicate_spans: pa.Table,
    ) -> pa.RecordBatch:
        """Build one compressed row per bucket, plus one of duplicate spans in an arbitrary bucket."""
        order = np.argsort(bucket_ids, kind="stable")
        routed = table.append_column("on_boundary", pa.array(on_boundary)).take(order)
        offsets = arrays.run_offsets(bucket_ids[order])
        payloads = [
            _compress(routed.slice(start, end - start))
            for start, end in zip(offsets, offsets[1:])
        ]
        span_bucket_id = int(
            _deterministic_uniforms(duplicate_spans).sum() % 1 * self.buckets
        )
        return pa.record_batch(
            {
                "bucket": np.append(
                    bucket_ids[order[offsets[:-1]]], span_bucket_id
                ).astype(np.int32),
                "is_settled": [False] * len(payloads) + [True],
                "content": [*payloads, _compress(duplicate_spans)],
            }
        )


def _sort_buckets(
    texts: DataFrame, hash_pass: _HashPartitionPass, boundaries: _BucketBoundaries
) -> DataFrame:
    """Return duplicate spans and each bucket's first occurrence of its ``boundary`` windows."""
    broadcast_boundaries = texts.sparkSession.sparkContext.broadcast(boundaries)

    def partition_suffixes(batches: tasks.Batches) -> tasks.Batches:
        for table in hash_pass.read(batches):
            yield from broadcast_boundaries.value.deal(table, hash_pass.window)

    def find_bucket_duplicates(batches: tasks.Batches) -> tasks.Batches:
        suffix_batches = []
        for batch in batches:
            for is_resolved, payload in zip(
                batch["is_settled"].to_pylist(), batch["content"]
            ):
                if is_resolved:
                    yield from _to_findings_batches(
                        pa.table(_decompress(payload.as_py(), SPAN_SCHEMA))
                    )
                else:
                    suffix_batches.append(
                        _decompress(payload.as_py(), _ROUTED_SUFFIX_SCHEMA)
                    )
        bucket = pa.Table.from_batches(
            suffix_batches, _ROUTED_SUFFIX_SCHEMA
        ).combine_chunks()
        suffix_batches.clear()
        duplicate_indices, spans = suffixes.find_repeated_spans(
            bucket, hash_pass.window
        )
        yield from _to_findings_batches(spans)
        boundary_rows = bucket.take(
            np.setdiff1d(np.flatnonzero(bucket["on_boundary"]), duplicate_indices)
        )
        boundary_rows = boundary_rows.append_column(
            "end", pc.add(boundary_rows["start"], hash_pass.window)
        )
        yield from _to_findings_batches(
            boundary_rows.select(SPAN_SCHEMA.names), boundary_rows["context"]
        )

    routed = tasks.map_batches(
        texts, partition_suffixes, "bucket int, is_settled boolean, content binary"
    )
    by_bucket = routed.repartitionById(boundaries.buckets, "bucket")
    return tasks.map_batches(
        by_bucket, find_bucket_duplicates, from_arrow_schema(_FINDINGS_SCHEMA)
    )


def _compare_across_boundaries(findings: DataFrame) -> DataFrame:
    """Return all duplicate spans, including duplicates across bucket boundaries.

    Each bucket has at most two boundary windows, so the groups being ranked are small.
    """
    earliest_first = Window.partitionBy("boundary").orderBy(*_DOCUMENT_KEY, "start")
    cross_bucket_duplicates = (
        findings.where(col("boundary").isNotNull())
        .withColumn("place", rank().over(earliest_first))
        .where(col("place") > 1)
    )
    local_duplicates = findings.where(col("boundary").isNull())
    return local_duplicates.select(SPAN_SCHEMA.names).union(
        cross_bucket_duplicates.select(SPAN_SCHEMA.names)
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into sorted ``starts`` and ``ends``."""
    by_start = Window.partitionBy(_DOCUMENT_KEY).orderBy("start")
    preceding_rows = by_start.rowsBetween(Window.unboundedPreceding, -1)
    starts_new_span = col("covered").isNull() | (col("start") > col("covered"))
    return (
        spans.withColumn("covered", F.max("end").over(preceding_rows))
        .groupBy(_DOCUMENT_KEY)
        .agg(
            sort_array(collect_list(when(starts_new_span, col("start")))).alias(
                "starts"
            ),
            array_append(
                sort_array(collect_list(when(starts_new_span, col("covered")))),
                F.max("end"),
            ).alias("ends"),
        )
    )


def _remove_spans(documents: DataFrame) -> DataFrame:
    empty_array = array().cast("array<int>")
    documents = documents.withColumns(
        {
            "content": coalesce("text", lit("")).cast("binary"),
            "n_bytes": zero_if_null(octet_length("text")),
            "starts": coalesce("starts", empty_array),
            "ends": coalesce("ends", empty_array),
        }
    )
    retained_segments = zip_with(
        array_prepend("ends", 0),
        array_append("starts", col("n_bytes")),
        lambda start, end: substr(col("content"), start + 1, end - start).cast(
            "string"
        ),
    )
    documents = documents.withColumn("remainder", array_join(retained_segments, ""))
    return with_results(
        documents,
        n_bytes=col("n_bytes").cast("long"),
        n_removed=(col("n_bytes") - octet_length("remainder")).cast("long"),
        removed=arrays_zip("starts", "ends").cast(
            "array<struct<start: int, end: int>>"
        ),
        kept_bytes=col("remainder").cast("binary"),
        text=make_valid_utf8("remainder"),
    )


def _deterministic_uniforms(table: pa.Table) -> np.ndarray:
    """Hash each row's ``id`` and ``start`` to a value in [0, 1) that is stable across retries."""
    ids = table["id"].to_numpy()
    starts = table["start"].to_numpy()
    hashes = arrays.splitmix64(arrays.splitmix64(ids) + starts.astype(np.uint64))
    return (hashes >> np.uint64(32)) / 2**32


def _weighted_quantiles(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    thresholds = np.arange(_SAMPLES_PER_BUCKET, weights.sum(), _SAMPLES_PER_BUCKET)
    return keys[order[np.searchsorted(np.cumsum(weights[order]), thresholds)]]


def _to_findings_batches(
    spans: pa.Table, boundary: pa.ChunkedArray | None = None
) -> list[pa.RecordBatch]:
    boundary = pa.nulls(len(spans), pa.binary()) if boundary is None else boundary
    return spans.append_column("boundary", boundary).cast(_FINDINGS_SCHEMA).to_batches()


def _compress(table: pa.Table) -> bytes:
    # Spark's default shuffle codec barely compresses prose; Zstandard more than halves its size.
    batch = pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )
    return zstandard.compress(batch.serialize())


def _decompress(payload: bytes, schema: pa.Schema) -> pa.RecordBatch:
    return pa.ipc.read_record_batch(pa.py_buffer(zstandard.decompress(payload)), schema)
