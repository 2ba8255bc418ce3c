"""Test PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from fleetledger.llm import pii, queries
from fleetledger.llm.pii_examples import generate_synthetic_examples
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_documents_df,
    collect_ordered_column,
    make_numbered_documents_df,
    read_rows,
)


@pytest.fixture(scope="module")
def model(spark):
    return pii.train_span_model(generate_synthetic_examples(spark))


def assert_certain_spans_match_reference(spark, model, texts):
    spans_per_doc = collect_ordered_column(
        pii.find_personal_data(make_numbered_documents_df(spark, texts), model), "spans"
    )
    for text, spans in zip(texts, spans_per_doc, strict=True):
        certain_spans = {
            (span.kind, span.start, span.end) for span in spans if span.certain
        }
        assert certain_spans == set(plain.find_certain_pii_spans(text)), text


def test_sample_corpus_digests_match_reference(spark, medium_fleet):
    pii_df = queries.personal_data(spark, medium_fleet)
    texts = dict(read_rows(medium_fleet))
    rows = pii_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain.find_certain_pii_spans(texts[row.doc_id])
        labels = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = Counter(kind for kind, _, _ in spans)
        assert list(row[1:5]) == [counts[kind] for kind in plain.CERTAIN_PATTERNS]
        assert row.base_sha256 == plain.sha256(",".join(labels))
        assert [label for label in row.spans.split(",") if label in labels] == labels
        assert row.spans.count("secret:") == texts[row.doc_id].lower().count(
            'token = "'
        )
    assert "Python" not in pii_df._jdf.queryExecution().executedPlan().toString()


def test_certain_spans_match_reference_on_random_fragments(spark, model):
    fragments = [
        *"@..--++  ()a😀\n_",
        "1",
        "25",
        "256",
        "0007",
        "a@b.c",
        "1.2.3",
        "4111111111111111",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    assert_certain_spans_match_reference(spark, model, texts)


def test_handles_long_repeated_patterns_and_many_matches(spark, model):
    texts = [
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "+" + "1-" * 50_000,
        "é 1.2.3.4 " * 3000,
    ]
    assert_certain_spans_match_reference(spark, model, texts)


def test_model_detects_additional_spans_from_format_and_context(spark, model):
    cases = {
        "Please call 415-555-0132 after six": "Please call [PHONE] after six",
        "Your order 415-555-0132 has shipped": None,
        "He is jo.doe [at] example [dot] org.": "He is [EMAIL].",
        "SSN 123-45-6789, IBAN DE89 3704 0044 0532 0130 00.": "SSN [NATIONAL_ID], IBAN [IBAN].",
        '😀 token = "3fdf5a35c7b8d733c0b5c7d364eda8ac88d929d1"': '😀 token = "[SECRET]"',
        "fixed in commit 3fdf5a35c7b8d733c0b5c7d364eda8ac88d929d1": None,
        "4111111111111111 5500005555555559": "[CARD] [CARD]",
        "On 2024-03-05 at 12:30:45 about 12 500 people came, 1998-2004 fewer": None,
        "from 1.2.3.4@host.example to 10.0.0.1": "from [EMAIL] to [IP]",
    }
    redacted_texts = collect_ordered_column(
        pii.find_personal_data(make_numbered_documents_df(spark, cases), model),
        "redacted",
    )
    assert redacted_texts == [expected or text for text, expected in cases.items()]


def test_accuracy_on_unseen_examples(spark, model):
    unseen_df = generate_synthetic_examples(spark, 11_000).join(
        generate_synthetic_examples(spark), "text", "left_anti"
    )
    labelled_df = unseen_df.select(
        lit(0).alias("doc_id"), "text", col("spans").alias("truth")
    )
    rows = pii.find_personal_data(labelled_df, model, keep=["truth"]).collect()
    is_correct = [
        [(span.kind, span.start, span.end) for span in row.spans]
        == list(map(tuple, row.truth))
        for row in rows
    ]
    assert sum(is_correct) >= 0.95 * len(rows) > 1000


def test_handles_edge_case_rows(spark, model):
    redacted_df = pii.find_personal_data(
        make_documents_df(spark, EDGE_CASE_ROWS), model
    ).select("doc_id", "redacted")
    assert collect_row_counts(redacted_df) == Counter(
        (doc_id, text and text.replace("a@b.example", "[EMAIL]"))
        for doc_id, text, _, _ in EDGE_CASE_ROWS
    )
    assert pii.find_personal_data(make_documents_df(spark, []), model).collect() == []
