"""Test Jaccard deduplication by blocked matrix product against a brute-force Python reference."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from fleetledger.llm import jaccard, queries, shingle_order
from fleetledger.llm.incidence import IncidenceMatrix
from tests.llm import plain
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    replace_random_words,
    collect_ordered_column,
    make_numbered_documents_df,
    generate_text,
    read_rows,
)


@pytest.mark.parametrize("corpus", ["medium_fleet", "odd_corpus", "empty_corpus"])
def test_matches_brute_force(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    expected = Counter(plain.jaccard_components(read_rows(corpus_dir)))
    assert collect_row_counts(queries.near_duplicates(spark, corpus_dir)) == expected


def test_threshold_boundary_case_folding_and_short_texts(spark):
    words = generate_text(1, 14).split()
    texts = [" ".join(words[:count]) for count in (14, 12, 10)]
    texts += ["One  Two", "one\ntwo", "two one", "É", "é", "one two one"]
    assert collect_ordered_column(
        jaccard.find_jaccard_components(make_numbered_documents_df(spark, texts)),
        "component_id",
    ) == [0, 0, 2, 3, 3, 5, 6, 7, 8]


def test_large_clusters_chains_and_hot_shingles(spark, monkeypatch, many_slices):
    monkeypatch.setattr(jaccard, "_MAX_BLOCK_ROWS", 30)
    monkeypatch.setattr(shingle_order, "_HOT_IN_CORPUS", 20)
    monkeypatch.setattr("fleetledger.llm.rows.MAX_BROADCAST_BYTES", 0)
    base_text = generate_text(1, 120)
    chain_words = generate_text(2, 500).split()
    shared_passage = generate_text(3, 60)
    texts = [replace_random_words(base_text, seed, seed % 5) for seed in range(250)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    texts += [
        f"{shared_passage} {generate_text(100 + seed, seed % 20)}"
        for seed in range(150)
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    components_df = jaccard.find_jaccard_components(make_documents_df(spark, rows))
    assert collect_row_counts(components_df) == Counter(plain.jaccard_components(rows))


def test_revision_chain_is_replicated_only_to_neighbour_tiles(spark, monkeypatch):
    original_multiply = jaccard._multiply
    tile_row_counts = []

    def multiply_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_multiply(tiles_df, *args)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    monkeypatch.setattr(jaccard, "_MAX_BLOCK_ROWS", 2)
    chain_words = generate_text(1, 220).split()
    rows = [(start, " ".join(chain_words[start : start + 14])) for start in range(200)]
    components_df = jaccard.find_jaccard_components(make_documents_df(spark, rows))
    assert collect_row_counts(components_df) == Counter(plain.jaccard_components(rows))
    # There are 100 blocks, but each document shares shingles with at most 18 others.
    assert tile_row_counts[0] <= 19 * len(rows)


def test_custom_width_and_threshold_on_small_vocabulary(spark):
    rng = random.Random(1)
    rows = [
        (i, " ".join(rng.choices("abcde", k=rng.randrange(14)))) for i in range(300)
    ]
    components_df = jaccard.find_jaccard_components(
        make_documents_df(spark, rows), width=2, min_percent=65
    )
    assert collect_row_counts(components_df) == Counter(
        plain.jaccard_components(rows, 2, 65)
    )


def test_overlap_counts_include_dense_and_sparse_columns():
    texts = [
        f"{generate_text(0, 20)} {generate_text(1 + i // 2, 20)} {generate_text(500 + i % 7, 9)}"
        for i in range(90)
    ]
    matrix = IncidenceMatrix.of(pa.array(texts), 5)
    shingle_sets = list(map(plain.shingles, texts))
    overlaps = matrix.overlaps(matrix.rows(10, 80))
    assert overlaps.tolist() == [
        [len(left & right) for right in shingle_sets[10:80]] for left in shingle_sets
    ]


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (None, text),
        (7, replace_random_words(text, 1, 1)),
        (9, text),
        (1, ""),
        (2, ""),
        (3, None),
    ]
    rows += [
        (5, other_text, "en", "b"),
        (5, other_text, "en", "a"),
        (None, generate_text(3, 9)),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        make_documents_df(spark, rows), ["doc_id", "source"]
    )
    assert collect_row_counts(deduplicated_df) == Counter(
        (doc_id, "a") for doc_id in (7, 1, 2, 3, 5, None)
    )
