"""Corpus preprocessing pipeline: filter, clean, deduplicate, decontaminate and tokenize documents.

Each stage consumes the output of the previous one. All but the last return the columns
``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; any others are dropped. Null values in
a column other than ``text`` pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from fleetledger.llm import boilerplate, bpe, decontamination, jaccard, quality
from fleetledger.llm.queries import read_table
from fleetledger.scratch import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.assess_quality(docs, keep=COLUMNS).filter("kept").select(COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``.

    Exact and near duplicates count as one document, so they are not mistaken for boilerplate.
    Documents containing only boilerplate are dropped; those already null or blank are kept.
    """
    grouped = jaccard.with_copy_group(docs.select(COLUMNS))
    stripped = boilerplate.strip_boilerplate(
        grouped, copy_group="copy_group", keep=COLUMNS
    )
    has_content = (col("n_lines_dropped") == 0) | col("text").rlike(r"\S")
    return stripped.filter(has_content).select(
        *COLUMNS[:-1], length("text").cast("long").alias("n_chars")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, near duplicates and repeated rows, keeping the lowest ID."""
    return jaccard.drop_near_duplicates(docs, COLUMNS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    leaks = decontamination.find_leaks(
        docs, read_table(spark, sf_dir, "benchmark"), keep=COLUMNS
    )
    return leaks.filter(~col("contaminated")).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with ``n_tokens``, ``token_ids`` and a hash of the decoded tokens.

    ``decoded_sha256`` matches the hash of the original text if the round trip is lossless. Null
    text produces no tokens and decodes as empty.
    """
    metadata_cols = ["doc_id", "lang", "source"]
    return bpe.encode_and_decode(docs, offsets=False, keep=metadata_cols).select(
        *metadata_cols,
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
