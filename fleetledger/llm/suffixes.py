"""Sparse suffix arrays: suffix selection, sorting and duplicate detection.

A *window* is any substring of the minimum match length. Its *anchor* is the position of its
minimizer, the 16-byte substring with the smallest hash. Equal windows have their anchors at the
same offset, so only suffixes that start at anchors (about one in forty) need sorting. Each suffix
stores only the bytes of the windows anchored at it, since comparisons never read beyond them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from fleetledger.llm import arrays

KEY_BYTES = 16

#: ``context`` begins at byte ``start`` of document (``id``, ``tag``); ``lead`` is the offset of
#: the suffix within ``context``.
SUFFIX_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "tag": pa.int32(),
        "start": pa.int32(),
        "lead": pa.int16(),
        "context": pa.binary(),
    }
)
#: A duplicate byte range in a document, from ``start`` (inclusive) to ``end`` (exclusive).
SPAN_SCHEMA = pa.schema(
    {"id": pa.int64(), "tag": pa.int32(), "start": pa.int32(), "end": pa.int32()}
)

_WINDOWS_PER_STEP = 1 << 17


def iter_anchored_suffixes(
    documents: pa.RecordBatch, texts: pa.StringArray, window_size: int
) -> Iterator[pa.Table]:
    """Yield tables of all anchored suffixes for documents keyed by ``id`` and ``tag``."""
    data, offsets = arrays.from_string_array(texts)
    for chunk_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_STEP):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_STEP + window_size - 1]
        window_anchors = _find_window_anchors(chunk, window_size)
        runs = arrays.run_offsets(window_anchors)
        anchors = window_anchors[runs[:-1]].astype(np.int64) + chunk_start
        doc_indices = np.searchsorted(offsets, anchors, "right") - 1
        start = np.maximum(runs[:-1] + chunk_start, offsets[doc_indices])
        end = np.minimum(
            runs[1:] - 1 + chunk_start + window_size, offsets[doc_indices + 1]
        )
        has_full_window = end - start >= window_size
        anchors, doc_indices, start, end = (
            values[has_full_window] for values in (anchors, doc_indices, start, end)
        )
        columns = {
            "id": documents["id"].take(doc_indices),
            "tag": documents["tag"].take(doc_indices),
            "start": start - offsets[doc_indices],
            "lead": anchors - start,
            "context": _extract_substrings(chunk, start - chunk_start, end - start),
        }
        yield pa.table(columns, SUFFIX_SCHEMA)


def count_anchored_windows(suffixes: pa.Table, window_size: int) -> np.ndarray:
    """Return the number of windows anchored at each suffix."""
    return pc.binary_length(suffixes["context"]).to_numpy() - window_size + 1


def extract_window_suffixes(
    suffixes: pa.Table, rows: np.ndarray, shifts: np.ndarray, window_size: int
) -> pa.Table:
    """Extract single-window suffixes at byte offsets ``shifts`` in the contexts of ``rows``."""
    data, offsets = _unpack_contexts(suffixes)
    columns = {
        "id": suffixes["id"].take(rows),
        "tag": suffixes["tag"].take(rows),
        "start": suffixes["start"].to_numpy()[rows] + shifts,
        "lead": np.zeros(len(rows), np.int16),
        "context": _extract_substrings(
            data, offsets[rows] + shifts, np.full(len(rows), window_size)
        ),
    }
    return pa.table(columns, SUFFIX_SCHEMA)


def get_leading_bytes(suffixes: pa.Table, num_bytes: int) -> np.ndarray:
    """Return the first ``num_bytes`` of each suffix as sortable NumPy byte strings."""
    data, offsets = _unpack_contexts(suffixes)
    prefixes = _gather_byte_windows(
        data, offsets[:-1] + suffixes["lead"].to_numpy(), num_bytes
    )
    return prefixes.view(f"S{num_bytes}").ravel()


def deduplicate_suffixes(suffixes: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the earliest suffix for each distinct context and the spans of its duplicates."""
    context_ids = (
        suffixes["context"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    positions = _corpus_order_keys(suffixes)
    min_positions = _min_by_group(context_ids, positions)
    first_indices = np.zeros(len(min_positions), np.int64)
    is_first = positions == min_positions[context_ids]
    first_indices[context_ids[is_first]] = np.flatnonzero(is_first)
    duplicates = suffixes.filter(~is_first)
    start = duplicates["start"].to_numpy()
    end = start + pc.binary_length(duplicates["context"]).to_numpy()
    return suffixes.take(first_indices), _merge_adjacent_spans(duplicates, start, end)


def find_repeated_spans(
    suffixes: pa.Table, window_size: int
) -> tuple[np.ndarray, pa.Table]:
    """Return the indices of suffixes that repeat a window of an earlier one, and the repeated spans.

    Two windows anchored at offset ``d`` are equal if their suffixes share ``window_size - d`` bytes
    and the preceding ``d`` bytes also match. Suffixes are therefore sorted forwards and backwards,
    and for each ``d`` the longest common prefix (LCP) arrays split both orders into equivalence
    classes.
    """
    data, offsets = _unpack_contexts(suffixes)
    lead = suffixes["lead"].to_numpy().astype(np.int64)
    anchors = offsets[:-1] + lead
    suffix_lengths = offsets[1:] - anchors
    order, lcp = _argsort_with_lcp(data, anchors, suffix_lengths, window_size)
    max_lcp = _max_neighbour_lcp(lcp)
    is_candidate = max_lcp >= np.maximum(window_size - lead[order], KEY_BYTES)
    # After filtering, the LCP of adjacent candidates is the minimum over the range between them.
    ranks = np.flatnonzero(is_candidate)
    lcp = np.minimum.reduceat(np.append(lcp, 0), np.append(0, ranks + 1))[:-1]
    rows = order[ranks]
    max_lcp = np.minimum(max_lcp[ranks], suffix_lengths[order[ranks]])

    backward_order, backward_lcp = _argsort_with_lcp(
        data[::-1], len(data) - anchors[rows], lead[rows], window_size - KEY_BYTES
    )
    backward_ranks = np.argsort(backward_order)
    backward_max_lcp = np.minimum(
        _max_neighbour_lcp(backward_lcp)[backward_ranks], lead[rows]
    )

    corpus_positions = _corpus_order_keys(suffixes)[rows]
    min_shift = np.full(len(rows), window_size)
    max_shift = np.full(len(rows), -1)
    for shift in range(window_size - KEY_BYTES + 1):
        candidates = np.flatnonzero(
            (max_lcp >= window_size - shift) & (backward_max_lcp >= shift)
        )
        forward_ids = np.cumsum(lcp < window_size - shift)[candidates]
        backward_ids = np.cumsum(backward_lcp < shift)[backward_ranks[candidates]]
        group_ids = (
            pa.array(forward_ids << 32 | backward_ids)
            .dictionary_encode()
            .indices.to_numpy()
        )
        positions = corpus_positions[candidates]
        duplicates = candidates[
            positions > _min_by_group(group_ids, positions)[group_ids]
        ]
        min_shift[duplicates], max_shift[duplicates] = (
            np.minimum(min_shift[duplicates], shift),
            shift,
        )

    # All windows of a suffix contain its anchor, so the duplicates merge into a single span.
    is_duplicate = max_shift >= 0
    doc_anchors = (suffixes["start"].to_numpy() + lead)[rows[is_duplicate]]
    doc_keys = suffixes.select(["id", "tag"]).take(rows[is_duplicate])
    return rows[is_duplicate], _merge_adjacent_spans(
        doc_keys,
        doc_anchors - max_shift[is_duplicate],
        doc_anchors - min_shift[is_duplicate] + window_size,
    )


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Argsort the rows of a matrix using Bentley-Sedgewick three-way radix quicksort.

    Each segment of rows with a common prefix is partitioned on the next column into rows less than,
    equal to and greater than a pivot. Only the equal rows advance to the following column. All
    active segments are partitioned in a single vectorized step.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    start = np.array([0])
    size = np.array([len(keys)])
    depth = np.array([0])
    while (is_active := (size > 1) & (depth < keys.shape[1])).any():
        start = start[is_active]
        size = size[is_active]
        depth = depth[is_active]
        offsets = arrays.lengths_to_offsets(size)
        rows = order[arrays.concat_ranges(start, size)]
        values = keys.ravel()[rows * keys.shape[1] + np.repeat(depth, size)]
        pivot = np.repeat(values[offsets[:-1] + rng.integers(size)], size)

        segments = []
        for mask, depth_increment in (
            (values < pivot, 0),
            (values == pivot, 1),
            (values > pivot, 0),
        ):
            indices = np.flatnonzero(mask)
            count = arrays.row_sums(mask, offsets)
            order[arrays.concat_ranges(start, count)] = rows[indices]
            segments.append((start, count, depth + depth_increment))
            start = start + count
        start, size, depth = map(np.concatenate, zip(*segments))
    return order


def _find_window_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1) * arrays.GOLDEN_MULTIPLIER
    min_hashes = (words[:-8] ^ (words[8:] >> np.uint64(7))) * arrays.GOLDEN_MULTIPLIER
    # Pack the position into the low 32 bits so the sliding minimum also gives the argmin.
    min_hashes &= np.uint64(0xFFFFFFFF00000000)
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    width = 1
    target_width = window_size - KEY_BYTES + 1
    while step := min(width, target_width - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step
    return min_hashes.astype(np.uint32)


def _unpack_contexts(suffixes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return arrays.from_string_array(suffixes["context"].combine_chunks())


def _gather_byte_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    return sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]


def _build_length_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.tri(width + 1, width, -1, bool)[np.minimum(lengths, width)]


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    width = int(lengths.max(initial=1))
    content = _gather_byte_windows(data, starts, width)[
        _build_length_mask(lengths, width)
    ]
    return arrays.to_string_array(
        content, arrays.lengths_to_offsets(lengths), pa.binary()
    )


def _argsort_with_lcp(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of zero-padded strings and their LCP array, capped at ``max_lcp``."""
    width = 8 * (max_lcp // 8 + 1)
    strings = _gather_byte_windows(data, starts, width)
    strings *= _build_length_mask(lengths, width)
    order = multikey_quicksort(strings.view(">u8").astype(np.uint64))
    strings = strings[order]
    mismatches = strings[1:] != strings[:-1]
    mismatches[:, max_lcp] = True
    return order, np.append(0, mismatches.argmax(axis=1))[: len(order)]


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp, np.roll(lcp, -1))


def _corpus_order_keys(suffixes: pa.Table) -> np.ndarray:
    """Return integer sort keys that order suffixes by document, then by position."""
    doc_keys = suffixes.select(["id", "tag"])
    ids, tags = (column.to_numpy() for column in doc_keys.columns)
    id_ranks = np.unique(ids, return_inverse=True)[1]
    doc_ranks = np.unique((id_ranks << 32) + tags, return_inverse=True)[1]
    return (
        (doc_ranks << 32) + suffixes["start"].to_numpy() + suffixes["lead"].to_numpy()
    )


def _min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    minima = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, group_ids, values)
    return minima


def _merge_adjacent_spans(
    doc_keys: pa.Table, start: np.ndarray, end: np.ndarray
) -> pa.Table:
    """Build a span table, merging each span that starts within or at the end of the previous one."""
    ids = doc_keys["id"].to_numpy()
    tags = doc_keys["tag"].to_numpy()
    can_merge = (ids[1:] == ids[:-1]) & (tags[1:] == tags[:-1])
    can_merge &= (start[:-1] <= start[1:]) & (start[1:] <= end[:-1])
    run_starts = np.flatnonzero(np.append(True, ~can_merge)[: len(ids)])
    return pa.table(
        [
            ids[run_starts],
            tags[run_starts],
            start[run_starts],
            np.maximum.reduceat(end, run_starts),
        ],
        SPAN_SCHEMA,
    )
