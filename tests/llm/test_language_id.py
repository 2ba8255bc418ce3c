"""Test the forward algorithm against exhaustive segmentation, and check held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetledger.llm import language_id, lattice, queries
from fleetledger.llm.lattice import PieceLattice
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
    read_rows,
    write_corpus,
)

LATTICE = PieceLattice(
    [piece.encode() for piece in (" a", "ab", "aba", "bab", " ab", "é", "aéb")]
)
WORDS = ["abab", "a", "baébab", "aaabababa", "語"]


def enumerate_segmentations(content):
    if not content:
        yield []
    for piece_id, piece in enumerate(LATTICE.pieces):
        if content.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(content[len(piece) :])
            )


@pytest.mark.parametrize("long_word_bytes", [0, 5, 512])
def test_scores_and_expected_counts_sum_over_all_segmentations(
    monkeypatch, long_word_bytes
):
    monkeypatch.setattr(lattice, "_LONG_WORD_BYTES", long_word_bytes)
    monkeypatch.setattr(lattice, "_BYTES_PER_BLOCK", 3)
    models = np.random.default_rng(0).dirichlet(np.ones(len(LATTICE.pieces)), 2)
    word_counts = np.arange(1, len(WORDS) + 1)
    expected_scores = np.zeros((len(WORDS), 2))
    expected_counts = np.zeros(len(LATTICE.pieces))
    for index, word in enumerate(WORDS):
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        probabilities = np.array(
            [models[:, segmentation].prod(axis=1) for segmentation in segmentations]
        )
        expected_scores[index] = np.log(probabilities.sum(axis=0))
        for segmentation, posterior in zip(
            segmentations, probabilities[:, 0] / probabilities[:, 0].sum()
        ):
            np.add.at(expected_counts, segmentation, word_counts[index] * posterior)
    assert LATTICE.log_likelihoods(pa.array(WORDS), models) == pytest.approx(
        expected_scores
    )
    assert LATTICE.expected_counts(
        pa.array(WORDS), word_counts, models[0]
    ) == pytest.approx(expected_counts)


def test_long_word_does_not_underflow():
    uniform_model = np.full((1, len(LATTICE.pieces)), 1e-3)
    (score,) = LATTICE.log_likelihoods(pa.array(["z" * 2000]), uniform_model)[0]
    assert score == pytest.approx(2001 * math.log(1e-3))


def test_counts_all_segmentations_of_long_word():
    # With one- and two-letter pieces, the number of segmentations is a Fibonacci number.
    pair_lattice = PieceLattice([b"zz"])
    previous_count, segmentation_count = 0, 1
    for _ in range(10_000):
        previous_count, segmentation_count = (
            segmentation_count,
            previous_count + segmentation_count,
        )
    word = pa.array(["z" * 10_000])
    unit_weights = np.ones(len(pair_lattice.pieces))
    assert pair_lattice.log_likelihoods(word, unit_weights[None])[
        0, 0
    ] == pytest.approx(math.log(segmentation_count), rel=1e-9)
    expected_counts = pair_lattice.expected_counts(word, np.array([2]), unit_weights)
    assert expected_counts @ list(map(len, pair_lattice.pieces)) == pytest.approx(
        2 * 10_001
    )


def test_held_out_accuracy(spark, medium_fleet):
    true_labels = dict(read_rows(medium_fleet, columns=("doc_id", "lang")))
    held_out_rows = queries.languages(spark, medium_fleet).filter("held_out").collect()
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in held_out_rows)
        >= 0.98 * len(held_out_rows)
        > 0
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    # The checksum of doc_id "2" places it in the held-out split.
    rows = [
        (1, generate_text(1, 50), "en", "a"),
        (2, generate_text(2, 50, "de"), "de", "a"),
    ]
    predictions_df = queries.languages(spark, write_corpus(tmp_path, rows))
    assert collect_row_counts(predictions_df) == Counter(
        [(1, False, "en", 1.0), (2, True, "en", 1.0)]
    )


def test_handles_edge_case_rows(spark, odd_corpus, empty_corpus):
    rows = queries.languages(spark, odd_corpus).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    undetermined_ids = {
        row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)
    }
    assert undetermined_ids == {1, 2, 3, None}
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)
    assert queries.languages(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"),
    [(["b", "a"], ("a", pytest.approx(0.5))), ([None], ("und", 0))],
)
def test_tie_breaking_and_model_without_languages(spark, labels, expected):
    labelled_df = make_documents_df(
        spark, [(0, "same words", label, None) for label in labels]
    )
    model = language_id.train_language_model(labelled_df, iterations=1)
    assert (
        language_id.identify_languages(
            make_numbered_documents_df(spark, ["same"]), model
        ).first()[1:]
        == expected
    )
