"""Tests for distributed suffix array deduplication against a brute-force Python reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetledger.llm import queries, suffix_dedup, suffixes
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_documents_df,
    replace_random_words,
    collect_ordered_column,
    make_numbered_documents_df,
    generate_text,
    read_rows,
)


def assert_equals_brute_force(spark, texts, window, **options):
    rows = list(enumerate(texts))
    random.Random(0).shuffle(rows)
    deduplicated_df = suffix_dedup.remove_duplicate_substrings(
        make_documents_df(spark, rows), min_bytes=window, **options
    )
    actual = {
        row.doc_id: (list(map(tuple, row.removed)), row.kept_bytes)
        for row in deduplicated_df.collect()
    }
    assert actual == plain.remove_duplicate_spans(rows, window)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.integers(0, 2)] * 4), max_size=60))
def test_multikey_quicksort(rows):
    order = suffixes.multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 4))
    assert [rows[index] for index in order] == sorted(rows)


def test_sample_digests_match_reference(spark, small_fleet):
    rows = read_rows(small_fleet)
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert set(collect_row_counts(queries.repeated_strings(spark, small_fleet))) == {
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            plain.sha256(kept_bytes),
        )
        for doc_id, (spans, kept_bytes) in plain.remove_duplicate_spans(rows).items()
    }


def test_handles_minimum_length_overlaps_and_document_boundaries(spark):
    text = generate_text(1, 60)
    other_text = generate_text(2, 60)
    texts = [
        text,
        text[:99],
        text[5:105],
        f"#{text[:100]}#{text[:100]}",
        "ab" * 90,
        "\0" * 101,
    ]
    texts += [
        other_text[:60],
        other_text[60:120],
        other_text[:120],
        "\0" * 99,
        "",
        None,
    ]
    assert_equals_brute_force(spark, texts, 100)


@pytest.mark.parametrize("window", [16, 21, 40])
def test_binary_alphabet_matches_brute_force(spark, window):
    rng = random.Random(window)
    blocks = ["".join(rng.choices("a\0", k=9)) for _ in range(4)]
    texts = ["".join(rng.choices(blocks, k=rng.randrange(30))) for _ in range(80)]
    assert_equals_brute_force(spark, texts, window, bucket_size=400)


def test_deduplicates_frequent_substring_across_buckets(spark):
    base_text = generate_text(0, 40)
    texts = [
        f"{generate_text(n % 150, 12)} {base_text[:90]} {generate_text(n % 70, 12)}"
        for n in range(1, 600)
    ]
    texts += [replace_random_words(base_text, seed, 1) for seed in range(100)]
    assert_equals_brute_force(spark, texts, 100, bucket_size=150)


def test_multiple_passes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("fleetledger.llm.rows.MAX_BROADCAST_BYTES", 0)
    texts = [
        replace_random_words(generate_text(seed % 9, 80, "ru"), seed, 3)
        for seed in range(40)
    ]
    assert_equals_brute_force(spark, texts, 100, bucket_size=200, max_buckets=3)


def test_preserves_raw_bytes_of_split_utf8_character(spark):
    text = generate_text(1, 30)
    deduplicated_df = suffix_dedup.remove_duplicate_substrings(
        make_numbered_documents_df(spark, [f"{text}é", f"{text}è!"])
    )
    assert collect_ordered_column(deduplicated_df, "kept_bytes")[1] == "è!".encode()[1:]
    assert collect_ordered_column(deduplicated_df, "text") == [f"{text}é", "�!"]


def test_handles_edge_case_rows_and_empty_corpus(spark, odd_corpus, empty_corpus):
    rows = queries.repeated_strings(spark, odd_corpus).collect()
    assert sorted(row.n_bytes for row in rows) == sorted(
        len((r[1] or "").encode()) for r in EDGE_CASE_ROWS
    )
    removed_byte_counts = {row.doc_id: row.n_removed for row in rows if row.n_spans}
    assert removed_byte_counts == {5: len(generate_text(2, 60)), -9: 299_999}
    assert queries.repeated_strings(spark, empty_corpus).collect() == []
