"""License detection using the Dice coefficient over word bigrams.

A notice is often one line of a long text, so templates are compared with word spans rather than
whole documents. Size bounds prune the search: to reach a coefficient of ``t`` with a template of
``n`` bigrams, a span must share at least ``n t / (2 - t)`` of them and have at most
``n (2 - t) / t`` bigrams in total. A template is only scored on documents that contain such a span.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, get, lit

from fleetledger.llm import arrays, tasks
from fleetledger.llm.license_templates import LicenseTemplate, load_standard_templates
from fleetledger.llm.words import split_normalized_words

#: Templates are broadcast, so their total size is limited.
MAX_TEMPLATE_CHARACTERS = 32 << 20

_MATCHES_SCHEMA = (
    "matches array<struct<license_id: string, dice: double, start: long, end: long>>"
)
# Spellings that license texts use interchangeably.
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "v": "version",
}
_ROUNDING_TOLERANCE = 1e-9


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    *,
    min_dice: float = 0.85,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Annotate rows with ``matches``, best first, and the top match's ``license_id`` and ``dice``.

    Text is lowercased and stripped of punctuation. Each match has a license ID, a Dice coefficient
    and the word range ``[start, end)``. When matches mostly overlap, only the best is kept; ties
    are broken by longest template, then license ID, then earliest position.

    Rows with no match, including null and empty texts, get a null license and a coefficient of 0.
    Long texts are not truncated. Rows are processed independently, so duplicate rows and null IDs
    pass through and no shuffle is needed.
    """
    templates = load_standard_templates() if templates is None else templates
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates may hold {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    scanner = documents.sparkSession.sparkContext.broadcast(
        _LicenseScanner(templates, min_dice)
    )

    def scan_batch(batch: pa.RecordBatch) -> tasks.Columns:
        return {"matches": scanner.value.scan(tasks.get_texts(batch))}

    scanned_df = tasks.annotate(documents, keep, scan_batch, _MATCHES_SCHEMA)
    best_match = get("matches", 0)
    return scanned_df.withColumns(
        {
            "license_id": best_match["license_id"],
            "dice": coalesce(best_match["dice"], lit(0.0)),
        }
    )


@dataclass(frozen=True)
class _TemplateBigrams:
    """A template's distinct bigrams and its total bigram count, including duplicates."""

    license_id: str
    bigrams: np.ndarray
    length: int


@dataclass(frozen=True)
class _LicenseMatch:
    pattern: _TemplateBigrams
    dice: float
    start: int
    end: int

    def precedence(self) -> tuple:
        return -self.dice, -self.pattern.length, self.pattern.license_id, self.start


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float) -> None:
        self._min_dice = min_dice
        texts = pa.array([template.text for template in templates], pa.string())
        spellings = [
            *split_normalized_words(texts).vocabulary.to_pylist(),
            *_CANONICAL_SPELLINGS,
            *_CANONICAL_SPELLINGS.values(),
        ]
        self._spellings = pa.array(spellings)
        canonical = pa.array(
            [_CANONICAL_SPELLINGS.get(word, word) for word in spellings]
        )
        self._word_numbers = canonical.dictionary_encode().indices.to_numpy()

        bigrams, offsets = self._bigrams(texts)
        self._patterns = [
            _TemplateBigrams(
                template.license_id,
                np.unique(bigrams[start : end - 1]),
                end - start - 1,
            )
            for template, start, end in zip(templates, offsets, offsets[1:])
            if end - start > 1
        ]
        self._known = pa.array(np.unique(bigrams))

    def scan(self, texts: pa.StringArray) -> list[list[tuple]]:
        bigrams, offsets = self._bigrams(texts)
        hits = np.flatnonzero(
            np.asarray(pc.is_in(bigrams, value_set=self._known)) & (bigrams >= 0)
        )
        hits = hits[np.argsort(bigrams[hits])]
        hit_bigrams = bigrams[hits]

        matches_by_doc: list[list[_LicenseMatch]] = [[] for _ in range(len(texts))]
        for pattern in self._patterns:
            hit_starts = np.searchsorted(hit_bigrams, pattern.bigrams)
            hit_counts = (
                np.searchsorted(hit_bigrams, pattern.bigrams, "right") - hit_starts
            )
            positions = np.sort(hits[arrays.concat_ranges(hit_starts, hit_counts)])
            doc_indices = np.searchsorted(offsets, positions, "right") - 1
            for doc_index, starts in self._within_size_bounds(
                pattern, positions, doc_indices
            ):
                doc_bigrams = bigrams[offsets[doc_index] : offsets[doc_index + 1] - 1]
                matches_by_doc[doc_index] += self._best_stretches(
                    pattern, doc_bigrams, starts - offsets[doc_index]
                )
        return [_drop_overlapping_matches(matches) for matches in matches_by_doc]

    def _bigrams(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bigram ID starting at each word (-1 for a text's last word) and text offsets.

        Template words have fixed IDs; out-of-vocabulary words are assigned higher ones.
        """
        words = split_normalized_words(texts)
        vocab_indices = (
            pc.index_in(words.vocabulary, value_set=self._spellings)
            .fill_null(-1)
            .to_numpy()
        )
        oov_ids = len(self._spellings) + np.arange(len(vocab_indices))
        word_ids = np.where(
            vocab_indices >= 0, self._word_numbers[vocab_indices], oov_ids
        )[words.ids]
        bigrams = word_ids << 32 | np.roll(word_ids, -1)
        bigrams[words.offsets[1:][words.counts > 0] - 1] = -1
        return bigrams, words.offsets

    def _longest(self, pattern: _TemplateBigrams) -> int:
        return math.floor(
            pattern.length * (2 - self._min_dice) / self._min_dice + _ROUNDING_TOLERANCE
        )

    def _within_size_bounds(
        self, pattern: _TemplateBigrams, positions: np.ndarray, doc_indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each document index with the span start positions that satisfy the size bounds."""
        min_overlap = math.ceil(
            len(pattern.bigrams) * self._min_dice / (2 - self._min_dice)
            - _ROUNDING_TOLERANCE
        )
        first = np.arange(len(positions) - min_overlap + 1)
        last = first + min_overlap - 1
        is_within_bounds = positions[last] - positions[first] < self._longest(pattern)
        first = first[is_within_bounds & (doc_indices[first] == doc_indices[last])]
        run_offsets = arrays.run_offsets(doc_indices[first])
        for start, end in zip(run_offsets, run_offsets[1:]):
            yield doc_indices[first[start]], positions[first[start:end]]

    def _best_stretches(
        self, pattern: _TemplateBigrams, bigrams: np.ndarray, starts: np.ndarray
    ) -> Iterator[_LicenseMatch]:
        """Yield the highest-scoring span for each start position, if it reaches ``min_dice``."""
        # A long license has thousands of start positions, so sort the region once for all of them.
        region_start = starts[0]
        max_length = self._longest(pattern)
        region = bigrams[region_start : starts[-1] + max_length]
        in_pattern = np.isin(region, pattern.bigrams)
        previous = _find_previous_occurrences(region)
        for start in starts.tolist():
            offset = start - region_start
            first_occurrences = np.flatnonzero(
                previous[offset : offset + max_length] < offset
            )
            sizes = len(pattern.bigrams) + np.arange(1, len(first_occurrences) + 1)
            dice = 2 * np.cumsum(in_pattern[offset:][first_occurrences]) / sizes
            best = dice.argmax()
            if dice[best] >= self._min_dice - _ROUNDING_TOLERANCE:
                yield _LicenseMatch(
                    pattern, dice[best], start, start + first_occurrences[best] + 2
                )


def _find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    is_duplicate = values[order[1:]] == values[order[:-1]]
    previous = np.full(len(values), -1)
    previous[order[1:][is_duplicate]] = order[:-1][is_duplicate]
    return previous


def _drop_overlapping_matches(matches: list[_LicenseMatch]) -> list[tuple]:
    """Return matches best first, dropping any that are more than half covered by better ones."""
    selected = []
    covered = np.zeros(max((match.end for match in matches), default=0), bool)
    for match in sorted(matches, key=_LicenseMatch.precedence):
        if covered[match.start : match.end].mean() <= 0.5:
            covered[match.start : match.end] = True
            selected.append(
                (match.pattern.license_id, match.dice, match.start, match.end)
            )
    return selected
