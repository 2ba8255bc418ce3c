"""End-to-end pipeline tests: each stage's filters are applied and clean documents are preserved."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from fleetledger.llm import latent_space
from fleetledger.llm.queries import read_table
from tests.llm import plain
from tests.llm.corpus import (
    LEAKED_ITEM,
    EDGE_CASE_ROWS,
    collect_row_counts,
    replace_random_words,
    generate_text,
    write_corpus,
)

ALL_IDS = Counter(row[0] for row in EDGE_CASE_ROWS)
DROPPED_EDGE_CASE_IDS = {
    "quality_rules": [1, 2, 3, None, 7, -9],
    "line_dedup": [],
    "near_duplicates": [4, 5],
    "decontamination": [8],
    "byte_bpe": [],
}


def test_drops_injected_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(12)}
    footer = generate_text(50, 25)
    rows = [
        (doc_id, f"{text}\n{footer}" if doc_id % 2 else text)
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (20, generate_text(20, 100).replace(" ", " %$ ;# ")),
        (21, footer),
        (22, clean_texts[1]),
        (23, replace_random_words(clean_texts[2], 0, 1)),
        (24, f"{generate_text(24, 100)} {LEAKED_ITEM}"),
    ]
    tokenized_rows = corpus_pipeline.run_pipeline(
        spark, write_corpus(tmp_path, rows)
    ).collect()
    encoder = plain.build_tiktoken_encoder()
    decoded = sorted(
        (row.doc_id, encoder.decode(row.token_ids)) for row in tokenized_rows
    )
    assert decoded == list(clean_texts.items())


def test_keeps_one_intact_document_per_large_duplicate_group(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(2, 32)}
    clean_texts[0] = "\n".join(generate_text(seed, 50) for seed in (100, 101, 102))
    # Most edits hit the long line, so shared lines make up a minority of each near-duplicate's text.
    clean_texts[1] = "\n".join(
        [generate_text(103, 30), generate_text(104, 200), generate_text(105, 40)]
    )
    footer = generate_text(50, 25)
    rows = [(doc_id, f"{text}\n{footer}") for doc_id, text in clean_texts.items()]
    rows += [(100 + i, f"{clean_texts[0]}\n{footer}") for i in range(29)]
    rows += [
        (200 + i, f"{replace_random_words(clean_texts[1], i, 1)}\n{footer}")
        for i in range(29)
    ]
    tokenized_rows = corpus_pipeline.run_pipeline(
        spark, write_corpus(tmp_path, rows)
    ).collect()
    encoder = plain.build_tiktoken_encoder()
    decoded = sorted(
        (row.doc_id, encoder.decode(row.token_ids)) for row in tokenized_rows
    )
    assert decoded == sorted(clean_texts.items())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_edge_case_rows(spark, odd_corpus, name, stage):
    docs_df = read_table(spark, odd_corpus)
    result_df = stage(spark, docs_df, odd_corpus)
    if name != "byte_bpe":
        assert result_df.dtypes == docs_df.select(corpus_pipeline.COLUMNS).dtypes
    retained_ids = Counter(
        {
            doc_id: count
            for (doc_id,), count in collect_row_counts(
                result_df.select("doc_id")
            ).items()
        }
    )
    assert retained_ids == ALL_IDS - Counter(DROPPED_EDGE_CASE_IDS[name])


def test_decontamination_fits_on_all_documents(spark, tmp_path, monkeypatch):
    fit_row_counts = []
    original_svd = latent_space.randomised_svd

    def svd_spy(texts_df, *args):
        fit_row_counts.append(texts_df.count())
        return original_svd(texts_df, *args)

    monkeypatch.setattr(latent_space, "randomised_svd", svd_spy)
    rows = [
        (doc_id, generate_text(doc_id, 100) + " " * 100_000) for doc_id in range(100)
    ]
    corpus_dir = write_corpus(
        tmp_path, [*rows, (100, LEAKED_ITEM)], benchmark=[LEAKED_ITEM]
    )
    clean_df = corpus_pipeline.decontaminate(
        spark, read_table(spark, corpus_dir), corpus_dir
    )
    assert collect_row_counts(clean_df.select("doc_id")) == Counter(
        (doc_id,) for doc_id, _ in rows
    )
    assert fit_row_counts == [101 + 1]


def test_tokenize_stage_round_trips_every_text(spark, odd_corpus):
    tokens_df = corpus_pipeline.tokenize(
        spark, read_table(spark, odd_corpus), odd_corpus
    )
    expected = Counter(
        (row[0], sha256((row[1] or "").encode()).hexdigest()) for row in EDGE_CASE_ROWS
    )
    assert collect_row_counts(tokens_df.select("doc_id", "decoded_sha256")) == expected


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run_pipeline(spark, empty_corpus).collect() == []
