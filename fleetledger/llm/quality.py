"""Document quality filters based on tokeniser fertility.

Public tokeniser vocabularies were trained on ordinary prose. Text with unusually short or long
tokens, frequent byte fallback, or few distinct tokens is rarely worth training on. Typical values
vary by language and script, so thresholds are computed separately for each combination.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    greatest,
    least,
    lit,
    log2,
    struct,
    try_divide,
    when,
)
from sentencepiece import SentencePieceProcessor

from fleetledger.llm import arrays, vocabularies
from fleetledger.llm.rows import get_passthrough_columns, join_findings, with_results
from fleetledger.llm.tasks import Columns, annotate, get_texts
from fleetledger.llm.words import WordCache, TokenizedTexts, split_words
from fleetledger.scratch import materialize

SYMBOLS = b"#*$%&|<>"
SCRIPTS = (
    *(
        "Latin",
        "Cyrillic",
        "Greek",
        "Arabic",
        "Hebrew",
        "Devanagari",
        "Bengali",
        "Tamil",
        "Thai",
    ),
    *("Hangul", "Hiragana", "Katakana", "Han"),
)
_SCRIPT_PATTERNS = {name: rf"\p{{{name}}}" for name in SCRIPTS} | {"Other": r"\pL"}
# Punctuation and symbols add to the token count but are excluded from the character count.
_NON_ALPHANUMERIC_PATTERN = r"[^\pL\pM\pN]+"
_REPEAT_WINDOW = 8
# Drop the whitespace lookahead: single words do not need it, and it overflows on very long runs.
_WORD_PATTERN = vocabularies.SPLIT_PATTERN.replace(r"\s+(?!\S)|", "")
_METRIC_TYPES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "script": "string",
    "n_pieces": "long",
    "chars_per_piece": "double",
    "chars_per_token": "double",
    "byte_fallback_share": "double",
    "token_entropy": "double",
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds, either absolute or relative to a document's peer group medians.

    A peer group contains the documents with the same language and script that pass the two base
    rules. Entropy grows with length, so its peer groups also use power-of-two length buckets.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    #: Alphanumeric characters per token, as multiples of the median. Both tokenisers must agree.
    fertility_band: tuple[float, float] = (0.7, 1.6)
    #: Maximum amount by which the fraction of byte-fallback pieces may exceed the median.
    max_fallback_excess: float = 0.15
    #: Minimum token entropy, as a multiple of the median.
    min_entropy_ratio: float = 0.85
    #: Fertility and entropy thresholds closer to the median, which reject only if both are violated.
    #: Separator padding violates both, while unusual names lower the first and raise the second.
    padding_limits: tuple[float, float] = (0.9, 0.94)


def assess_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    language: str | None = "lang",
    keep: Sequence[str] = ("doc_id",),
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each row's metrics, ``base_failed``, ``kept`` and first failed rule (``reason``).

    Words are split on ASCII whitespace; null and empty texts have no words and fail as too short.
    Texts are never truncated. Rows with a null ``language``, or all rows if no language column is
    given, are grouped by script only. Duplicate rows each count towards the medians and get the
    same result. Values exactly at a threshold pass. Empty input returns no rows.
    """
    meter_broadcast = documents.sparkSession.sparkContext.broadcast(
        _FertilityMeter(tokenizer_dir)
    )

    def compute_metrics(batch: pa.RecordBatch) -> Columns:
        texts = get_texts(batch)
        words = split_words(texts)
        return {
            **_compute_surface_counts(texts, words),
            **meter_broadcast.value.measure(words),
        }

    fields = ", ".join(
        f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items()
    )
    language_columns = [language] if language else []
    metrics = materialize(
        annotate(documents, [*keep, *language_columns], compute_metrics, fields)
    ).select(
        struct(*get_passthrough_columns(keep, _METRIC_TYPES)).alias("kept"),
        *_METRIC_TYPES,
        concat_ws("/", "script", *language_columns).alias("peers"),
        floor(log2(col("n_pieces") + 1)).alias("length_class"),
    )
    too_short = col("n_words") < rules.min_words
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    medians = _compute_peer_medians(metrics.filter(~too_short & ~repetitive))
    violations = {
        "too_short": too_short,
        "repetitive": repetitive,
        **_build_outlier_conditions(rules),
    }
    reason = coalesce(
        *[when(condition, name) for name, condition in violations.items()]
    )
    return with_results(
        join_findings(metrics, medians, ["peers", "length_class"]),
        **{name: col(name) for name in _METRIC_TYPES},
        base_failed=too_short | repetitive,
        kept=reason.isNull(),
        reason=reason,
    )


def _compute_peer_medians(metrics: DataFrame) -> DataFrame:
    def median(name: str) -> Column:
        # Spark keeps a count per distinct value, so rounding bounds each group's aggregation state.
        return F.median(F.round(least(name, lit(32.0)), 2)).alias(f"usual_{name}")

    fertility_medians = metrics.groupBy("peers").agg(
        median("chars_per_piece"),
        median("chars_per_token"),
        median("byte_fallback_share"),
    )
    entropy_medians = metrics.groupBy("peers", "length_class").agg(
        median("token_entropy")
    )
    return entropy_medians.join(fertility_medians, "peers")


def _build_outlier_conditions(rules: QualityRules) -> dict[str, Column]:
    def ratio_to_median(name: str) -> Column:
        return try_divide(name, f"usual_{name}")

    fertility_ratios = ratio_to_median("chars_per_piece"), ratio_to_median(
        "chars_per_token"
    )
    entropy_ratio = ratio_to_median("token_entropy")
    padding_fertility_limit, padding_entropy_limit = rules.padding_limits
    fallback_excess = col("byte_fallback_share") - col("usual_byte_fallback_share")
    return {
        "byte_fallback": fallback_excess > rules.max_fallback_excess,
        "short_tokens": greatest(*fertility_ratios) < rules.fertility_band[0],
        "long_tokens": least(*fertility_ratios) > rules.fertility_band[1],
        "low_entropy": entropy_ratio < rules.min_entropy_ratio,
        "padded": (greatest(*fertility_ratios) < padding_fertility_limit)
        & (entropy_ratio < padding_entropy_limit),
    }


def _compute_surface_counts(texts: pa.StringArray, words: TokenizedTexts) -> Columns:
    data, offsets = arrays.from_string_array(words.vocabulary)
    symbol_counts = arrays.row_sums(
        np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets
    )
    return {
        "n_words": words.counts,
        "n_symbols": words.totals(symbol_counts),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = TokenizedTexts.of(
        line_lists.flatten(),
        arrays.lengths_to_offsets(line_lists.value_lengths().to_numpy()),
    )
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary)).to_numpy() > 0
    )
    keys = np.sort((lines.owners << 32 | lines.ids)[has_word[lines.ids]])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    ngram_hashes = arrays.window_hashes(
        arrays.splitmix64(words.owners << 32 | words.ids), _REPEAT_WINDOW
    )
    # Word hashes include the text index, so an n-gram spanning two texts never matches another.
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    starts = (
        pc.indices_nonzero(pc.is_in(ngram_hashes, value_set=duplicate_hashes))
        .to_numpy()
        .astype(np.int64)
    )
    is_covered = np.zeros(len(words.ids), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return arrays.row_sums(is_covered, words.offsets)


class _FertilityMeter:
    """Computes metrics from SentencePiece *pieces* and multilingual byte-level BPE *tokens*."""

    def __init__(self, tokenizer_dir: str | None) -> None:
        model_path = vocabularies.resolve_vocabulary_path(
            vocabularies.SENTENCEPIECE_MODEL_FILE, tokenizer_dir
        )
        ranks_path = vocabularies.resolve_vocabulary_path(
            vocabularies.MULTILINGUAL_RANKS_FILE, tokenizer_dir
        )
        self._pieces = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
        self._is_fallback = np.array(
            self._pieces.is_byte(list(range(len(self._pieces))))
        )
        self._ranks = vocabularies.read_ranks(ranks_path)
        self._memo = WordCache()

    @cached_property
    def _tokens(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=_WORD_PATTERN, mergeable_ranks=self._ranks, special_tokens={}
        )

    def measure(self, words: TokenizedTexts) -> Columns:
        word_features = self._memo.results(words.vocabulary, self._describe)
        word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
        n_alphanumeric = words.totals(word_features.field("n_alphanumeric").to_numpy())
        n_tokens = words.totals(word_features.field("n_tokens").to_numpy())

        pieces, word_offsets = arrays.from_list_array(
            word_features.field("pieces").take(words.ids)
        )
        text_offsets = word_offsets[words.offsets]
        n_pieces = np.diff(text_offsets)
        keys = np.sort(arrays.offsets_to_row_indices(text_offsets) << 32 | pieces)
        run_offsets = arrays.run_offsets(keys)
        text_indices, piece_ids = np.divmod(keys[run_offsets[:-1]], 1 << 32)
        frequencies = np.diff(run_offsets) / n_pieces[text_indices]
        return {
            "word_chars": words.totals(word_lengths),
            "script": _detect_dominant_scripts(
                words, word_features.field("script").to_numpy(), word_lengths
            ),
            "n_pieces": n_pieces,
            "chars_per_piece": n_alphanumeric / np.maximum(n_pieces, 1),
            "chars_per_token": n_alphanumeric / np.maximum(n_tokens, 1),
            "byte_fallback_share": np.bincount(
                text_indices, frequencies * self._is_fallback[piece_ids], len(n_pieces)
            ),
            "token_entropy": np.bincount(
                text_indices, -frequencies * np.log2(frequencies), len(n_pieces)
            ),
        }

    def _describe(self, words: pa.StringArray) -> pa.StructArray:
        word_list = words.to_pylist()
        pieces = self._pieces.encode(word_list, num_threads=1)
        flat_pieces = np.fromiter(itertools.chain.from_iterable(pieces), np.int32)
        n_tokens = [len(self._tokens.encode_ordinary(f" {word}")) for word in word_list]
        script_ids = np.full(len(words), len(_SCRIPT_PATTERNS), np.int8)
        unmatched_indices = np.arange(len(words))
        for script_id, pattern in enumerate(_SCRIPT_PATTERNS.values()):
            is_match = np.asarray(
                pc.match_substring_regex(words.take(unmatched_indices), pattern)
            )
            script_ids[unmatched_indices[is_match]] = script_id
            unmatched_indices = unmatched_indices[~is_match]
        columns = {
            "pieces": arrays.to_list_array(
                flat_pieces, arrays.lengths_to_offsets(list(map(len, pieces)))
            ),
            "n_tokens": pa.array(n_tokens, pa.int32()),
            "n_alphanumeric": pc.utf8_length(
                pc.replace_substring_regex(words, _NON_ALPHANUMERIC_PATTERN, "")
            ),
            "script": pa.array(script_ids),
        }
        return pa.record_batch(columns).to_struct_array()


def _detect_dominant_scripts(
    words: TokenizedTexts, script_ids: np.ndarray, word_lengths: np.ndarray
) -> pa.StringArray:
    """Return each text's dominant script by total word length, or Latin if it has no letters."""
    n_texts = len(words.counts)
    n_scripts = len(_SCRIPT_PATTERNS) + 1
    flat_indices = words.owners * n_scripts + script_ids[words.ids]
    char_counts = np.bincount(
        flat_indices, word_lengths[words.ids], n_texts * n_scripts
    ).reshape(n_texts, n_scripts)
    return pa.array(list(_SCRIPT_PATTERNS)).take(char_counts[:, :-1].argmax(axis=1))
