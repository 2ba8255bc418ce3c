"""Latent semantic analysis of passages using TF-IDF vectors and distributed randomised SVD."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetledger.llm import arrays, tasks
from fleetledger.llm.words import split_normalized_words

#: Passage length in words. Consecutive passages overlap by half.
PASSAGE_WORDS = 32
#: Number of hash buckets for words, which bounds the size of the IDF table.
NUM_TERMS = 1 << 20

_NO_TERM = NUM_TERMS
_OVERSAMPLING = 16
_ROWS_PER_STEP = 1024
_FLOAT32_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Passages:
    """Word hashes and sliding-window passages for a batch of texts."""

    words: np.ndarray
    word_offsets: np.ndarray
    #: Per passage: source text index, starting word offset within that text, and distinct terms.
    texts: np.ndarray
    starts: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> Passages:
        """Split texts into passages, end-aligning each text's last one to keep it full length."""
        words = split_normalized_words(texts)
        hashes = words.hashes()
        stride = PASSAGE_WORDS // 2
        last_start = np.maximum(words.counts - PASSAGE_WORDS, 0)
        counts = (-(-last_start // stride) + 1) * (words.counts > 0)
        text_indices = np.repeat(np.arange(len(texts)), counts)
        starts = np.minimum(
            stride * arrays.concat_ranges(0 * counts, counts), last_start[text_indices]
        )

        all_terms = np.pad(
            (hashes % np.uint64(NUM_TERMS)).astype(np.int32), (0, PASSAGE_WORDS)
        )
        windows = np.lib.stride_tricks.sliding_window_view(all_terms, PASSAGE_WORDS)
        terms = windows[words.offsets[text_indices] + starts]
        terms[np.arange(PASSAGE_WORDS) >= words.counts[text_indices, None]] = _NO_TERM
        terms.sort(axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = _NO_TERM
        return cls(hashes, words.offsets, text_indices, starts, terms)

    def words_of(self, text: int) -> np.ndarray:
        """Return the word hashes of the text at the given index."""
        return self.words[self.word_offsets[text] : self.word_offsets[text + 1]]


@dataclass(frozen=True)
class TermSpace:
    """TF-IDF passage vectors, L2-normalised and then restricted to the selected ``terms``."""

    idf: np.ndarray
    terms: np.ndarray

    def project(self, passages: np.ndarray, basis: np.ndarray) -> np.ndarray:
        """Project the passage-term matrix onto ``basis``, which has one row per selected term."""
        return _sparse_dense_matmul(*self._entries(passages), len(passages), basis)

    def gram_times(
        self, passages: np.ndarray, weights: np.ndarray, matrix: np.ndarray
    ) -> np.ndarray:
        """Compute ``A.T @ diag(weights) @ A @ matrix`` for the passage-term matrix ``A``."""
        rows, columns, values = self._entries(passages)
        projected = _sparse_dense_matmul(rows, columns, values, len(passages), matrix)
        term_order = np.argsort(
            columns.astype(np.min_scalar_type(len(self.terms))), kind="stable"
        )
        weighted_values = (values * weights.astype(np.float32)[rows])[term_order]
        return _sparse_dense_matmul(
            columns[term_order],
            rows[term_order],
            weighted_values,
            len(self.terms),
            projected,
        )

    @cached_property
    def _columns(self) -> np.ndarray:
        columns = np.full(NUM_TERMS + 1, -1, np.int32)
        columns[self.terms] = np.arange(len(self.terms))
        return columns

    def _entries(
        self, passages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights = self.idf[passages]
        weights /= np.linalg.norm(weights, axis=1, keepdims=True)
        columns = self._columns[passages].ravel()
        positions = np.flatnonzero(columns >= 0)
        return (
            positions // PASSAGE_WORDS,
            columns[positions],
            weights.ravel()[positions],
        )


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each term's smoothed IDF over all passages, with a trailing 0 for ``_NO_TERM``."""

    def count_terms(batches: tasks.Batches) -> Iterator[np.ndarray]:
        for chunk in tasks.split_batches(batches):
            terms = Passages.of(tasks.get_texts(chunk)).terms
            counts = np.bincount(terms.ravel(), minlength=NUM_TERMS + 1)
            counts[_NO_TERM] = len(terms)
            yield counts

    counts = tasks.sum_arrays(texts.select("text"), count_terms, (NUM_TERMS + 1,))
    idf = 1 + np.log((counts[_NO_TERM] + 1) / (counts + 1))
    idf[_NO_TERM] = 0
    return idf.astype(np.float32)


def randomised_svd(
    texts: DataFrame, space: TermSpace, rank: int, power: int = 1
) -> np.ndarray:
    """Compute the top right singular vectors of the ``text`` passages, weighted by ``weight``.

    Uses the range finder of Halko, Martinsson and Tropp (2011). The passage-term matrix ``A`` is
    never materialised: each pass multiplies a thin matrix by ``A.T @ A`` per partition. Their
    Nystrom method orders the vectors from the last product, so only ``power`` scans are needed.
    """
    sc = texts.sparkSession.sparkContext
    broadcast_space = sc.broadcast(space)

    def multiply_by_gram(matrix: np.ndarray) -> np.ndarray:
        broadcast_matrix = sc.broadcast(matrix.astype(np.float32))

        def multiply_partition(batches: tasks.Batches) -> Iterator[np.ndarray]:
            for chunk in tasks.split_batches(batches):
                passages = Passages.of(tasks.get_texts(chunk))
                weights = chunk["weight"].to_numpy()[passages.texts]
                yield broadcast_space.value.gram_times(
                    passages.terms, weights, broadcast_matrix.value
                )

        return tasks.sum_arrays(texts, multiply_partition, matrix.shape)

    sketch_size = min(rank + _OVERSAMPLING, len(space.terms))
    basis = np.random.default_rng(0).standard_normal((len(space.terms), sketch_size))
    for _ in range(max(power, 1)):
        test_matrix = basis
        sketch = multiply_by_gram(basis)
        basis, r_factor = np.linalg.qr(sketch)
    core_inverse = np.linalg.pinv(
        test_matrix.T @ sketch, _FLOAT32_TOLERANCE, hermitian=True
    )
    _, eigenvectors = np.linalg.eigh(r_factor @ core_inverse @ r_factor.T)
    return np.ascontiguousarray(basis @ eigenvectors[:, ::-1][:, :rank], np.float32)


def _sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    num_rows: int,
    dense: np.ndarray,
) -> np.ndarray:
    """Multiply a sparse COO matrix of ``num_rows`` rows by ``dense``. Entries must be row-sorted."""
    counts = np.bincount(rows, minlength=num_rows)
    row_starts = arrays.lengths_to_offsets(counts)[:-1]
    product = np.zeros((num_rows, dense.shape[1]), np.float32)
    # Group rows with the same number of entries into batches of small dense products.
    for count in np.unique(counts[counts > 0]).tolist():
        row_indices = np.flatnonzero(counts == count)
        entry_indices = row_starts[row_indices, None] + np.arange(count)
        row_values = values[entry_indices][:, None]
        col_indices = columns[entry_indices]
        batch_size = max(_ROWS_PER_STEP // count, 1)
        for start in range(0, len(row_indices), batch_size):
            batch = slice(start, start + batch_size)
            product[row_indices[batch]] = (
                row_values[batch] @ dense.take(col_indices[batch], axis=0)
            )[:, 0]
    return product
