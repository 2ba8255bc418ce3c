"""Queries that run each corpus operator on a full table and return compact, comparable results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from fleetledger.llm import (
    boilerplate,
    bpe,
    decontamination,
    jaccard,
    language_id,
    licenses,
    pii,
    quality,
    quotations,
    suffix_dedup,
)
from fleetledger.llm.pii_candidates import CANDIDATE_GENERATORS, PII_KINDS
from fleetledger.llm.pii_examples import generate_synthetic_examples


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of those marked ``certain``."""
    model = pii.train_span_model(generate_synthetic_examples(spark))
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    return pii.find_personal_data(read_table(spark, data_dir), model).select(
        "doc_id",
        *[
            count_spans(generator.kind).alias(f"n_{generator.kind}")
            for generator in CANDIDATE_GENERATORS
            if generator.certain
        ],
        sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = language_id.train_language_model(documents.filter(~is_held_out))
    return language_id.identify_languages(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's parent, position in reply order and text with quotes removed."""
    return quotations.link_quotations(read_table(spark, data_dir, "conversations"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and their locations."""
    return licenses.scan_licenses(read_table(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of direct matches."""
    return jaccard.find_jaccard_components(read_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's surface counts, quality filter result and fertility metrics."""
    results = quality.assess_quality(read_table(spark, data_dir))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        *dict.fromkeys(
            ["doc_id", *count_columns, "base_failed", "kept", *results.columns]
        )
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines repeated across many pages of its source."""
    return boilerplate.strip_boilerplate(read_table(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.encode_and_decode(read_table(spark, data_dir)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        coalesce(try_element_at("token_ends", lit(-1)), lit(0)).alias("last_offset"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the evidence for each benchmark match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    leaks = decontamination.find_leaks(read_table(spark, data_dir), benchmark)
    return leaks.select(
        "doc_id", "contaminated", size("matches").alias("n_items"), "matches"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication counts and a digest of the remaining text."""
    return suffix_dedup.remove_duplicate_substrings(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` labels, sorted by kind and position."""

    def build_sort_key(span: Column) -> Column:
        label = concat_ws(":", span.kind, span.start, span.end).alias("label")
        return struct(
            array_position(lit(list(PII_KINDS)), span.kind), span.start, span.end, label
        )

    return array_join(sort_array(transform(spans, build_sort_key))["label"], ",")
