"""Language identification using unigram models marginalised over all segmentations.

Each language has its own distribution over the subword pieces of a shared public vocabulary. The
likelihood of a text is the sum over all of its segmentations. Pieces never cross word boundaries,
so the sum factorises over words, and both training and scoring operate on distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetledger.llm import tasks
from fleetledger.llm.lattice import PieceLattice
from fleetledger.llm.rows import get_shuffle_partitions
from fleetledger.llm.vocabularies import (
    SENTENCEPIECE_MODEL_FILE,
    resolve_vocabulary_path,
)
from fleetledger.llm.words import WordCache, split_normalized_words
from fleetledger.scratch import materialize

UNDETERMINED = "und"
#: Limits the size of the broadcast model, which has one vocabulary-sized row per language.
MAX_LANGUAGES = 256
# Interpolation weight of the distribution pooled across all languages. This smoothing prevents a
# single loanword from ruling out a language.
_POOLED_SMOOTHING_WEIGHT = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Per-language priors (fractions of the training documents) and piece probabilities."""

    lattice: PieceLattice
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def predict(self, texts: pa.StringArray) -> tasks.Columns:
        """Return the most probable language of each text and its posterior probability."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = split_normalized_words(texts)
        word_scores = (
            self._memo.results(words.vocabulary, self._score).flatten().to_numpy()
        )
        scores_by_language = word_scores.reshape(-1, len(self.languages)).T
        log_probs = np.stack(
            [words.totals(row, np.float64) for row in scores_by_language], axis=1
        )
        log_probs += np.log(self.priors)
        posterior = 1 / np.exp(log_probs - log_probs.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        label_indices = np.where(
            has_letter, log_probs.argmax(axis=1), len(self.languages)
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(label_indices),
            "score": posterior * has_letter,
        }

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache()

    def _score(self, words: pa.StringArray) -> pa.Array:
        scores = self.lattice.log_likelihoods(words, self.probabilities).astype(
            np.float32
        )
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(self.languages))


def train_language_model(
    training_data: DataFrame, *, iterations: int = 3, tokenizer_dir: str | None = None
) -> LanguageModel:
    """Fit piece probabilities to all rows of ``text`` and ``lang`` by expectation-maximisation.

    The texts are scanned once to compute per-language word counts, which every iteration reuses.
    Rows with a null in either column are ignored, and duplicate rows are counted each time.
    """
    sc = training_data.sparkSession.sparkContext
    lattice = PieceLattice.from_sentencepiece(
        resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    examples = training_data.select("lang", "text").dropna()
    partial_counts = tasks.map_batches(
        examples, _count_words, "lang string, word string, n long"
    )
    word_counts = materialize(
        partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )

    language_rows = (
        word_counts.filter(col("word").isNull()).sort("lang").take(MAX_LANGUAGES + 1)
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"The lang column holds more than {MAX_LANGUAGES} languages")
    languages = [row.lang for row in language_rows]
    doc_counts = np.array([row.n for row in language_rows], float)

    words = word_counts.dropna().repartition(
        get_shuffle_partitions(training_data), "word"
    )
    broadcast_lattice = sc.broadcast(lattice)
    probabilities = np.full(
        (len(languages), len(lattice.pieces)), 1 / len(lattice.pieces)
    )
    for _ in range(iterations if languages else 0):
        expected_counts = _compute_expected_counts(
            words, languages, broadcast_lattice, probabilities
        )
        pooled_probs = expected_counts.sum(axis=0) + 1
        pooled_probs /= pooled_probs.sum()
        language_probs = (expected_counts + pooled_probs) / (
            expected_counts.sum(axis=1, keepdims=True) + 1
        )
        probabilities = (
            1 - _POOLED_SMOOTHING_WEIGHT
        ) * language_probs + _POOLED_SMOOTHING_WEIGHT * pooled_probs
    return LanguageModel(
        lattice, languages, doc_counts / doc_counts.sum(), probabilities
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict ``lang_pred`` and its posterior probability ``score`` from each row's text alone.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Long texts are not truncated, and ties are broken by ascending language name.
    Rows are scored independently, so duplicate rows and null ids are preserved.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return tasks.annotate(
        documents,
        keep,
        lambda chunk: broadcast_model.value.predict(tasks.get_texts(chunk)),
        "lang_pred string, score double",
        chunk_size=2 * tasks.CHUNK_SIZE,
    )


def _count_words(batches: tasks.Batches) -> tasks.Batches:
    """Count words per language in each chunk. Rows with a null word hold the document counts."""
    for chunk in tasks.split_batches(batches, 4 * tasks.CHUNK_SIZE):
        for language in chunk["lang"].unique():
            texts = tasks.get_texts(chunk.filter(pc.equal(chunk["lang"], language)))
            words = split_normalized_words(texts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(words.vocabulary) + 1),
                    "word": pa.concat_arrays(
                        [words.vocabulary, pa.nulls(1, pa.string())]
                    ),
                    "n": np.append(np.bincount(words.ids), len(texts)),
                }
            )


def _compute_expected_counts(
    word_counts: DataFrame,
    languages: list[str],
    broadcast_lattice: Broadcast[PieceLattice],
    probabilities: np.ndarray,
) -> np.ndarray:
    broadcast_probs = word_counts.sparkSession.sparkContext.broadcast(probabilities)

    def compute_partition_counts(batches: tasks.Batches) -> Iterator[np.ndarray]:
        expected_counts = np.zeros_like(broadcast_probs.value)
        for batch in batches:
            for language in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], language))
                lang_idx = languages.index(language.as_py())
                expected_counts[lang_idx] += broadcast_lattice.value.expected_counts(
                    lang_batch["word"],
                    lang_batch["n"].to_numpy(),
                    broadcast_probs.value[lang_idx],
                )
        yield expected_counts

    return tasks.sum_arrays(word_counts, compute_partition_counts, probabilities.shape)
