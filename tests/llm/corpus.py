"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "the ing er an re on at ed tion ly st ea".split(),
    "de": "sch ein ung ver keit ge lich zu ü ach pf ber".split(),
    "ru": "ст но ова ени при ка ть ол ый ро де ши".split(),
}
#: Column names that collide with those the operators use internally.
CLASHING_COLUMNS = (
    "id tag row kept spans matches found score lines site start end n_words n_shingles "
    "token_ids features value message level position"
).split()


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate deterministic random text. Different seeds share no long passages."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


LEAKED_ITEM = generate_text(900, 40)
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", "en", None),
    (3, " \t\r\n\x0b\x0c ", None, "a"),
    (None, generate_text(1, 60), None, None),
    (None, None, None, None),
    *[(4, generate_text(2, 60), "en", "a")] * 2,
    (5, generate_text(2, 60), "en", "b"),
    (6, generate_text(3, 60, "de"), "de", "a"),
    (6, generate_text(4, 60, "ru"), "ru", "a"),
    (7, "\0 😀  é  <|endoftext|> 12345 !!!", "en", "a"),
    (
        8,
        f"{generate_text(5, 150_000)}\n{LEAKED_ITEM} a@b.example. Released under the MIT License.",
        "en",
        "a",
    ),
    (-9, "a" * 300_000, "en", "a"),
]


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` rows, plus unused columns."""
    rows = [(*row, *("en", "a")[len(row) - 2 :]) for row in rows]
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(column_types.items())
    }
    lengths = pa.array(
        [None if row[1] is None else len(row[1]) for row in rows], pa.int64()
    )
    unused_columns = dict.fromkeys(CLASHING_COLUMNS, pa.repeat("needless", len(rows)))
    return pa.table({**columns, "n_chars": lengths, **unused_columns})


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(rows))


def make_numbered_documents_df(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents_df(spark, enumerate(texts))


def collect_ordered_column(df: DataFrame, column: str) -> list:
    """Collect a column by ``doc_id``, the input order of :func:`make_numbered_documents_df`."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def write_corpus(
    corpus_dir: Path,
    rows: Iterable[tuple],
    benchmark: Iterable[str | None] = (LEAKED_ITEM, None, ""),
) -> str:
    pq.write_table(table(rows), corpus_dir / "documents.parquet")
    texts = pa.array(list(benchmark), pa.string())
    benchmark_table = pa.table(
        {"item_id": pa.array(range(len(texts)), pa.int64()), "text": texts}
    )
    pq.write_table(benchmark_table, corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


def read_rows(
    corpus_dir: str, table_name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{corpus_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
