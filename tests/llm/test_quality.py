"""Test surface counts against a Python reference, and fertility thresholds on injected and labelled junk."""

import math
from collections import Counter

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from fleetledger.llm import quality, queries, vocabularies
from tests.llm import plain
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    collect_ordered_column,
    make_numbered_documents_df,
    generate_text,
    read_rows,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.mark.parametrize("corpus", ["medium_fleet", "odd_corpus", "empty_corpus"])
def test_surface_counts_match_reference(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    quality_df = queries.quality_verdicts(spark, corpus_dir)
    expected = Counter(
        (doc_id, *plain.compute_quality_counts(text))
        for doc_id, text in read_rows(corpus_dir)
    )
    assert collect_row_counts(quality_df.select("doc_id", *COUNT_COLUMNS)) == expected
    assert quality_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_base_rules_at_threshold_boundaries(spark):
    repeated_text = f"{generate_text(1, 9)} one {generate_text(1, 9)}"
    texts = [
        generate_text(2, 19),
        generate_text(2, 20),
        f"{repeated_text} {generate_text(3, 41)}",
        f"{repeated_text} {generate_text(3, 40)}",
    ]
    quality_df = quality.assess_quality(
        make_numbered_documents_df(spark, [*texts, "x\n\n \nx\nx \n\n \nx"])
    )
    assert collect_ordered_column(quality_df, "base_failed") == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert collect_ordered_column(quality_df, "n_dup_lines")[-1] == 2


def test_metrics_match_full_text_tokenization(spark):
    text = f"{generate_text(1, 30)} ꙮ 語, {generate_text(2, 9, 'ru')}!"
    model = SentencePieceProcessor(
        vocabularies.resolve_vocabulary_path(vocabularies.SENTENCEPIECE_MODEL_FILE)
    )
    pieces = model.encode(text)
    probabilities = [count / len(pieces) for count in Counter(pieces).values()]
    row = quality.assess_quality(make_numbered_documents_df(spark, [text])).first()
    assert (row.script, row.n_pieces) == ("Latin", len(pieces))
    assert row.chars_per_piece == pytest.approx(
        sum(map(str.isalnum, text)) / len(pieces)
    )
    assert row.byte_fallback_share == pytest.approx(
        sum(model.is_byte(pieces)) / len(pieces)
    )
    assert row.token_entropy == pytest.approx(
        -sum(p * math.log2(p) for p in probabilities)
    )


def test_very_long_words_are_encoded_without_chunking(spark):
    word = generate_text(1, 2000).replace(" ", "")
    ranks = vocabularies.read_ranks(
        vocabularies.resolve_vocabulary_path(vocabularies.MULTILINGUAL_RANKS_FILE)
    )
    encoder = tiktoken.Encoding(
        "", pat_str=vocabularies.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    quality_df = quality.assess_quality(
        make_numbered_documents_df(spark, [word, "\N{NO-BREAK SPACE}" * 1_100_000])
    )
    assert collect_ordered_column(quality_df, "chars_per_token") == [
        len(word) / len(encoder.encode(f" {word}")),
        0,
    ]


def test_fertility_thresholds_apply_per_script(spark):
    clean_texts = [
        generate_text(seed, 100, language)
        for language in ("en", "ru")
        for seed in range(15)
    ]
    latin_to_ethiopic = {
        codepoint: 0x1200 + codepoint - ord("a")
        for codepoint in range(ord("a"), ord("z") + 1)
    }
    clean_texts += [
        generate_text(seed, 100).translate(latin_to_ethiopic) for seed in range(3)
    ]
    junk_by_reason = {
        "short_tokens": generate_text(20, 100).replace(" ", " %$ ;# "),
        "byte_fallback": generate_text(21, 100).replace(" ", "ꙮ "),
        "low_entropy": " ".join(
            f"ation ation ation ation {word}" for word in generate_text(22, 30).split()
        ),
    }
    rows = [
        (doc_id, text, None, None)
        for doc_id, text in enumerate([*clean_texts, *junk_by_reason.values()])
    ]
    quality_df = quality.assess_quality(make_documents_df(spark, rows))
    assert collect_ordered_column(quality_df, "reason") == [None] * len(
        clean_texts
    ) + list(junk_by_reason)
    assert set(collect_ordered_column(quality_df, "script")) == {
        "Latin",
        "Cyrillic",
        "Other",
    }


def test_filter_decisions_agree_with_labels(spark, medium_fleet):
    labels_df = queries.read_table(spark, medium_fleet, "labels")
    quality_df = queries.quality_verdicts(spark, medium_fleet).filter("NOT base_failed")
    confusion_matrix = collect_row_counts(
        quality_df.join(labels_df, "doc_id").select("quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]
