"""Detect benchmark contamination, including paraphrases, using latent semantic retrieval.

Each document passage is projected into a latent space and compared with the benchmark passages.
Short excerpts have too little effect on a passage's embedding, so exact n-gram matches are also
looked up by hash. Both methods only generate candidates, which are verified by aligning the
surrounding words with the benchmark item. The benchmark is broadcast to avoid shuffling documents.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    size,
    sort_array,
    xxhash64,
)

from fleetledger.llm import arrays, latent_space, tasks
from fleetledger.llm.latent_space import PASSAGE_WORDS, NUM_TERMS, Passages, TermSpace
from fleetledger.llm.rows import get_passthrough_columns
from fleetledger.scratch import materialize

_MATCHES_TYPE = (
    "array<struct<item_id: long, cosine: double, lcs_share: double, overlap_share: double,"
    " has_verbatim_run: boolean, has_answer: boolean>>"
)
_ANSWER_PATTERN = r"(?is)\banswer\s*:(.*)"
_COSINES_PER_STEP = 1 << 21
_FIT_BYTES_PER_TASK = 128 << 20


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for matching a document span to a benchmark item. Shares are IDF-weighted."""

    #: Minimum cosine similarity for a candidate. Scaled down for items shorter than a passage.
    min_cosine: float = 0.3
    #: Copy detection: minimum LCS share of the item, or number of consecutive matching words.
    min_lcs_share: float = 0.6
    verbatim_words: int = 13
    #: Paraphrase detection: minimum bag-of-words overlap, lower if the answer is also present.
    min_overlap_share: float = 0.75
    min_overlap_with_answer: float = 0.45
    #: Shorter items occur in clean text by chance, so they must match an entire document.
    min_item_words: int = 6


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakThresholds = LeakThresholds(),
    *,
    answer: str | None = None,
    rank: int = 192,
    slice_bytes: int = 1 << 20,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Annotate each row with ``matches`` (evidence per matched item) and a ``contaminated`` flag.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Answers are read from the column named
    by ``answer``, defaulting to the text after "Answer:". Case and punctuation are ignored.

    IDF weights are computed over all documents. A ``rank``-dimensional latent space is fitted to
    the benchmark and all corpus passages, giving both sides equal total weight. The benchmark is
    broadcast in slices of about ``slice_bytes``, each requiring one fit and one corpus search.

    Null and empty texts on either side never match, and long texts are not truncated. Rows are
    evaluated independently, so duplicate rows and null ids are preserved. Benchmark items are
    deduplicated. An empty benchmark flags no rows, and an empty corpus returns no rows.
    """
    parsed_answer = regexp_extract("text", _ANSWER_PATTERN, 1)
    items = benchmark.select(
        col("item_id").cast("long"),
        "text",
        (col(answer) if answer else parsed_answer).alias("answer"),
    )
    items = materialize(items.dropna(subset="text").fillna({"answer": ""}).distinct())
    num_slices = max(
        math.ceil(_total_bytes(items, concat("text", "answer")) / slice_bytes), 1
    )

    idf = latent_space.compute_idf(documents)
    corpus_bytes = max(_total_bytes(documents, col("text")), 1)
    # Each fitting task returns a full matrix, so coalesce small partitions into fewer tasks.
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(corpus_bytes / (parallelism * _FIT_BYTES_PER_TASK))
    corpus = documents.select("text").coalesce(parallelism * tasks_per_core)

    passthrough_cols = get_passthrough_columns(
        keep, ["matches", "contaminated", "found"]
    )
    result = documents.select(
        *dict.fromkeys([*passthrough_cols, "text"]),
        array().cast(_MATCHES_TYPE).alias("matches"),
    )
    for slice_id in range(num_slices):
        slice_items = items.filter(
            pmod(xxhash64(*items.columns), num_slices) == slice_id
        )
        index = _BenchmarkIndex.fit(slice_items, corpus, corpus_bytes, idf, rank, rules)
        is_last = slice_id == num_slices - 1
        result = _match_benchmark_slice(
            result, index, passthrough_cols if is_last else [*passthrough_cols, "text"]
        )
        result = result if is_last else materialize(result)
    return result.withColumns(
        {"matches": sort_array("matches"), "contaminated": size("matches") > 0}
    )


def weighted_lcs(item: np.ndarray, weights: np.ndarray, text: np.ndarray) -> float:
    """Return the maximum total weight of a common subsequence of ``item`` and ``text``."""
    scores = np.zeros(len(text) + 1)
    for word, weight in zip(item, weights):
        scores[1:] = np.maximum.accumulate(
            np.where(text == word, scores[:-1] + weight, scores[1:])
        )
    return scores[-1]


@dataclass(frozen=True)
class _NgramIndex:
    """Sorted hashes of benchmark ``width``-grams, each mapped to a passage that contains it."""

    width: int
    hashes: np.ndarray
    queries: np.ndarray

    @classmethod
    def of(cls, items: Passages, max_width: int) -> Iterator[_NgramIndex]:
        """Yield one index per n-gram width. Items under ``max_width`` words form one n-gram."""
        widths = np.minimum(np.diff(items.word_offsets), max_width)
        for width in np.unique(widths[widths > 0]).tolist():
            hashes = arrays.window_hashes(items.words, width)
            positions, queries = _locate_ngrams(items, np.arange(len(hashes)), width)
            item_indices = items.texts[queries]
            keys = np.column_stack([hashes[positions], item_indices.astype(np.uint64)])
            unique_indices = np.unique(keys, axis=0, return_index=True)[1]
            selected = unique_indices[widths[item_indices[unique_indices]] == width]
            yield cls(width, hashes[positions[selected]], queries[selected])

    def shared_with(self, passages: Passages) -> np.ndarray:
        """Return the distinct (document passage, item passage) pairs that share an n-gram."""
        hashes = arrays.window_hashes(passages.words, self.width)
        hits = np.flatnonzero(
            np.asarray(pc.is_in(hashes, value_set=pa.array(self.hashes)))
        )
        positions, passage_indices = _locate_ngrams(passages, hits, self.width)
        starts = np.searchsorted(self.hashes, hashes[positions])
        counts = np.searchsorted(self.hashes, hashes[positions], "right") - starts
        queries = self.queries[arrays.concat_ranges(starts, counts)]
        return np.unique(
            np.column_stack([np.repeat(passage_indices, counts), queries]), axis=0
        )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for matching documents against one benchmark slice."""

    rules: LeakThresholds
    space: TermSpace
    basis: np.ndarray
    item_ids: list[int | None]
    items: Passages
    answers: Passages
    #: Latent vector and candidate cosine threshold for each benchmark passage.
    queries: np.ndarray
    thresholds: np.ndarray
    runs: list[_NgramIndex]

    @classmethod
    def fit(
        cls,
        items: DataFrame,
        corpus: DataFrame,
        corpus_bytes: int,
        idf: np.ndarray,
        rank: int,
        rules: LeakThresholds,
    ) -> _BenchmarkIndex:
        rows = items.collect()
        texts = pa.array([row.text for row in rows], pa.string())
        passages = Passages.of(texts)
        answers = Passages.of(pa.array([row.answer for row in rows], pa.string()))
        space = TermSpace(idf, np.unique(passages.terms[passages.terms < NUM_TERMS]))
        weighted_texts = items.select("text", lit(1.0).alias("weight")).union(
            corpus.withColumn("weight", lit(texts.nbytes / corpus_bytes))
        )
        basis = latent_space.randomised_svd(weighted_texts, space, rank)

        # Projection reduces a vector's norm. Rescale so an exact copy of any passage scores 1.
        embeddings = space.project(passages.terms, basis)
        queries = embeddings / np.maximum(
            (embeddings**2).sum(axis=1, keepdims=True), 1e-12
        )
        item_lengths = np.diff(passages.word_offsets)[passages.texts]
        thresholds = rules.min_cosine * np.sqrt(
            np.minimum(item_lengths / PASSAGE_WORDS, 1)
        )
        thresholds[item_lengths < rules.min_item_words] = np.inf
        item_ids = [row.item_id for row in rows]
        thresholds = thresholds.astype(np.float32)
        ngram_indexes = list(_NgramIndex.of(passages, rules.verbatim_words))
        return cls(
            rules,
            space,
            basis,
            item_ids,
            passages,
            answers,
            queries,
            thresholds,
            ngram_indexes,
        )

    def search(self, texts: pa.StringArray) -> list[list[dict]]:
        """Return the verified benchmark matches for each text."""
        passages = Passages.of(texts)
        candidates = defaultdict(list)
        pairs = itertools.chain(
            self._close_pairs(passages), self._verbatim_pairs(passages)
        )
        for passage_idx, query_idx, cosine in pairs:
            item_start = passages.starts[passage_idx] - self.items.starts[query_idx]
            text_idx = passages.texts[passage_idx]
            item_idx = self.items.texts[query_idx]
            candidates[text_idx, item_idx].append((cosine, item_start))

        matches = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), alignments in candidates.items():
            for cosine, item_start in sorted(alignments, reverse=True):
                if evidence := self._confirm(
                    item_idx, passages.words_of(text_idx), item_start
                ):
                    matches[text_idx].append(
                        {
                            "item_id": self.item_ids[item_idx],
                            "cosine": cosine,
                            **evidence,
                        }
                    )
                    break
        return matches

    def _close_pairs(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        batch_size = _COSINES_PER_STEP // max(*self.queries.shape, 1) + 1
        for start in range(0, len(passages.terms), batch_size):
            embeddings = self.space.project(
                passages.terms[start : start + batch_size], self.basis
            )
            cosines = embeddings @ self.queries.T
            hits = np.flatnonzero(cosines >= self.thresholds)
            passage_indices, query_indices = np.divmod(hits, len(self.queries))
            yield from zip(
                passage_indices + start,
                query_indices,
                np.minimum(cosines.ravel()[hits], 1).tolist(),
            )

    def _verbatim_pairs(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        text_lengths = np.diff(passages.word_offsets)[passages.texts]
        item_lengths = np.diff(self.items.word_offsets)[self.items.texts]
        batch_size = _COSINES_PER_STEP // max(self.queries.shape[1], 1) + 1
        for ngram_index in self.runs:
            pairs = ngram_index.shared_with(passages)
            text_len = text_lengths[pairs[:, 0]]
            item_len = item_lengths[pairs[:, 1]]
            pairs = pairs[
                (item_len >= self.rules.min_item_words) | (item_len == text_len)
            ]
            for start in range(0, len(pairs), batch_size):
                passage_indices, query_indices = pairs[start : start + batch_size].T
                embeddings = self.space.project(
                    passages.terms[passage_indices], self.basis
                )
                cosines = (embeddings * self.queries[query_indices]).sum(axis=1)
                yield from zip(
                    passage_indices, query_indices, np.minimum(cosines, 1).tolist()
                )

    def _confirm(
        self, item_idx: int, text_words: np.ndarray, item_start: int
    ) -> dict | None:
        """Verify a candidate near ``item_start`` and return its evidence, or None if rejected."""
        rules = self.rules
        item_words = self.items.words_of(item_idx)
        answer = self.answers.words_of(item_idx)
        margin = PASSAGE_WORDS + len(item_words) // 4 + len(answer)
        span = text_words[
            max(item_start - margin, 0) : item_start + len(item_words) + margin
        ]
        weights = self.space.idf[item_words % np.uint64(NUM_TERMS)].astype(np.float64)
        weights /= weights.sum()

        overlap = weights[_match_bag_of_words(item_words, span)].sum()
        min_overlap = min(rules.min_overlap_with_answer, rules.min_lcs_share)
        has_ngram_match = _has_common_ngram(item_words, span, rules.verbatim_words)
        if overlap < min_overlap and not has_ngram_match:
            return None
        has_answer = len(answer) > 0 and _has_common_ngram(answer, span, len(answer))
        lcs_share = weighted_lcs(item_words, weights, span)
        required_overlap = (
            rules.min_overlap_with_answer if has_answer else rules.min_overlap_share
        )
        if not (
            has_ngram_match
            or lcs_share >= rules.min_lcs_share
            or overlap >= required_overlap
        ):
            return None
        return {
            "lcs_share": round(lcs_share, 6),
            "overlap_share": round(overlap, 6),
            "has_verbatim_run": has_ngram_match,
            "has_answer": has_answer,
        }


def _match_benchmark_slice(
    documents: DataFrame, index: _BenchmarkIndex, keep: Sequence[str]
) -> DataFrame:
    """Append the matches from one benchmark slice to each row's ``matches``."""
    broadcast_index = documents.sparkSession.sparkContext.broadcast(index)
    annotated = tasks.annotate(
        documents,
        [*keep, "matches"],
        lambda chunk: {"found": broadcast_index.value.search(tasks.get_texts(chunk))},
        f"found {_MATCHES_TYPE}",
    )
    return annotated.withColumn("matches", concat("matches", "found")).drop("found")


def _locate_ngrams(
    passages: Passages, positions: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and passage indices of n-grams that do not cross a text boundary."""
    starts = passages.word_offsets[passages.texts] + passages.starts
    passage_indices = np.searchsorted(starts, positions, "right") - 1
    in_bounds = (
        positions + width <= passages.word_offsets[passages.texts[passage_indices] + 1]
    )
    return positions[in_bounds], passage_indices[in_bounds]


def _match_bag_of_words(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Return the indices of item words found in the text, using each occurrence at most once."""
    order = np.argsort(item)
    sorted_text = np.sort(text)
    sorted_item = item[order]
    prior_occurrences = np.arange(len(sorted_item)) - np.searchsorted(
        sorted_item, sorted_item
    )
    text_counts = np.searchsorted(sorted_text, sorted_item, "right") - np.searchsorted(
        sorted_text, sorted_item
    )
    return order[prior_occurrences < text_counts]


def _has_common_ngram(left: np.ndarray, right: np.ndarray, width: int) -> bool:
    ngrams = set(arrays.window_hashes(left, width).tolist())
    return not ngrams.isdisjoint(arrays.window_hashes(right, width).tolist())


def _total_bytes(df: DataFrame, text_col: Column) -> int:
    return df.agg(F.sum(octet_length(text_col))).first()[0] or 0
