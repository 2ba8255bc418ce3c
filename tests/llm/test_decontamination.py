"""Test retrieval against exhaustive search, SVD against NumPy, and detection of injected leaks."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import inline, lit

from fleetledger.llm import decontamination, latent_space, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    replace_random_words,
    collect_ordered_column,
    make_numbered_documents_df,
    generate_text,
    read_rows,
)


def make_benchmark_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def collect_matched_item_ids(leaks_df):
    return [
        [match.item_id for match in matches]
        for matches in collect_ordered_column(leaks_df, "matches")
    ]


def embed_passage(seed, passage):
    return f"{generate_text(2000 + seed, seed % 47)} {passage} {generate_text(3000 + seed, 50)}"


def test_flags_exactly_the_documents_containing_benchmark_items(spark, medium_fleet):
    items = [text.lower() for (text,) in read_rows(medium_fleet, "benchmark", ["text"])]
    rows = [(doc_id, text.lower()) for doc_id, text in read_rows(medium_fleet)]
    expected = {doc_id for doc_id, text in rows if any(item in text for item in items)}
    flagged_rows = (
        queries.benchmark_leaks(spark, medium_fleet).filter("contaminated").collect()
    )
    assert {row.doc_id for row in flagged_rows} == expected != set()


def test_recall_of_edited_items_in_low_rank_space(spark):
    items = [generate_text(seed, 15 + seed % 60) for seed in range(300)]
    contaminated_texts = [
        embed_passage(i, replace_random_words(item, i, len(item.split()) // 5))
        for i, item in enumerate(items)
    ]
    clean_texts = [generate_text(1000 + seed, 200) for seed in range(200)]
    matched_ids = collect_matched_item_ids(
        decontamination.find_leaks(
            make_numbered_documents_df(spark, contaminated_texts + clean_texts),
            make_benchmark_df(spark, items),
        )
    )
    assert sum(matched_ids[i] == [i] for i in range(len(items))) >= 0.98 * len(items)
    assert not any(matched_ids[len(items) :])


def test_detects_all_13_gram_overlaps_but_no_12_gram_overlaps(spark):
    # Common words have low weights, so these excerpts barely change the enclosing passages' vectors.
    common_words = generate_text(0, 100, "de").split()
    items = [
        " ".join(random.Random(seed).sample(common_words, 80)) for seed in range(100)
    ]
    cases = [(i, length) for i in range(len(items)) for length in range(12, 17)]
    texts = [
        embed_passage(i, " ".join(items[i].split()[i % 65 :][:length]))
        for i, length in cases
    ]
    leaks_df = decontamination.find_leaks(
        make_numbered_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert collect_matched_item_ids(leaks_df) == [
        [i] if length >= 13 else [] for i, length in cases
    ]


def test_short_items_and_ngrams_across_document_boundaries(spark):
    short_item = generate_text(1, 6)
    words = generate_text(2, 80).split()
    cases = [
        ("Yes, or no?", [0]),
        (embed_passage(5, "yes or no"), []),
        (embed_passage(6, short_item), [1]),
        (f"{generate_text(3, 40)} {' '.join(words[:7])}", []),
        (f"{' '.join(words[7:14])} {generate_text(4, 40)}", []),
        (f"{generate_text(5, 40)} {' '.join(words[-13:])}", [2]),
    ]
    docs_df = make_numbered_documents_df(spark, [text for text, _ in cases]).coalesce(1)
    benchmark_df = make_benchmark_df(spark, ["yes or no", short_item, " ".join(words)])
    assert collect_matched_item_ids(
        decontamination.find_leaks(docs_df, benchmark_df)
    ) == [expected for _, expected in cases]


def test_paraphrases_answers_and_excerpts_across_multiple_slices(spark):
    question = generate_text(1, 30)
    answer = generate_text(2, 3)
    long_item = generate_text(3, 300)
    shuffled_words = question.split()
    random.Random(0).shuffle(shuffled_words)
    loose_paraphrase = replace_random_words(" ".join(shuffled_words), 0, 12)
    passages = [
        (" ".join(shuffled_words), [0]),
        (f"{loose_paraphrase} {answer}", [0]),
        (loose_paraphrase, []),
        (answer, []),
        (question.upper().replace(" ", ",\n"), [0]),
        (" ".join(long_item.split()[100:125]), [1]),
        (f"{long_item} {question}", [0, 1]),
        ("yes or no", []),
    ]
    texts = [embed_passage(i, passage) for i, (passage, _) in enumerate(passages)]
    benchmark_df = make_benchmark_df(
        spark, [f"{question}? Answer: {answer}", long_item, "yes or no"]
    )
    leaks_df = decontamination.find_leaks(
        make_numbered_documents_df(spark, texts),
        benchmark_df.union(benchmark_df),
        slice_bytes=1500,
    )
    assert collect_matched_item_ids(leaks_df) == [expected for _, expected in passages]


def test_latent_space_is_fitted_on_large_corpus_without_sampling(spark):
    items = [generate_text(seed, 60) for seed in range(40)]
    texts = [
        embed_passage(i, replace_random_words(item, i, 12))
        for i, item in enumerate(items)
    ]
    texts += [generate_text(1000 + seed, 300) + " " * 100_000 for seed in range(100)]

    def compute_cosines(corpus):
        leaks_df = decontamination.find_leaks(
            make_numbered_documents_df(spark, corpus), make_benchmark_df(spark, items)
        )
        return dict(
            leaks_df.select(inline("matches")).select("item_id", "cosine").collect()
        )

    # A sum over all passages is independent of row order; a sum over a sample is not.
    baseline_cosines = compute_cosines(texts)
    assert len(baseline_cosines) == len(items)
    assert compute_cosines(texts[::-1]) == pytest.approx(baseline_cosines, abs=1e-4)


def test_randomised_svd_finds_leading_subspace(spark):
    texts = [
        replace_random_words(generate_text(seed % 5, 30), seed, 2)
        for seed in range(100)
    ]
    weighted_df = make_numbered_documents_df(spark, texts).select(
        "text", lit(1.0).alias("weight")
    )
    terms = latent_space.Passages.of(pa.array(texts)).terms
    space = latent_space.TermSpace(
        latent_space.compute_idf(weighted_df), np.unique(terms)[:-1]
    )
    matrix = space.project(terms, np.eye(len(space.terms), dtype=np.float32))
    basis = latent_space.randomised_svd(weighted_df, space, 5, power=2)
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1, rel=1e-5)
    exact_singular_values = np.linalg.svd(matrix, compute_uv=False)[:5]
    assert np.linalg.norm(matrix @ basis, axis=0) == pytest.approx(
        exact_singular_values, rel=1e-3
    )


def test_weighted_lcs_prefers_high_weight_words():
    item = np.array([1, 2, 3, 4])
    text = np.array([4, 1, 9, 2, 3])
    assert decontamination.weighted_lcs(item, np.array([1, 1, 1, 1]), text) == 3
    assert decontamination.weighted_lcs(item, np.array([1, 1, 1, 5]), text) == 5


def test_handles_edge_case_rows_and_empty_tables(spark, odd_corpus, empty_corpus):
    flags_df = queries.benchmark_leaks(spark, odd_corpus).select(
        "doc_id", "contaminated"
    )
    assert collect_row_counts(flags_df) == Counter(
        (row[0], row[0] == 8) for row in EDGE_CASE_ROWS
    )
    assert queries.benchmark_leaks(spark, empty_corpus).collect() == []
    leaks_df = decontamination.find_leaks(
        make_numbered_documents_df(spark, [generate_text(1, 50)]),
        make_benchmark_df(spark, []),
    )
    assert collect_matched_item_ids(leaks_df) == [[]]
