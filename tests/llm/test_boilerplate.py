"""Test per-site boilerplate removal against a Python reference and at threshold boundaries."""

from collections import Counter

import pytest

from fleetledger.llm import boilerplate, queries
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    collect_ordered_column,
    read_rows,
)


@pytest.mark.parametrize("corpus", ["medium_fleet", "odd_corpus", "empty_corpus"])
def test_matches_python_reference(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    rows = read_rows(corpus_dir, columns=("doc_id", "text", "source"))

    def trim_line(line):
        return line.strip(" \t\r\f\v")

    pages_per_host = Counter(host for _, _, host in rows)
    pages_per_line = Counter(
        (host, line)
        for _, text, host in rows
        for line in set(map(trim_line, (text or "").split("\n")))
    )
    boilerplate_keys = {
        key
        for key, count in pages_per_line.items()
        if key[1] and count >= 3 and count / pages_per_host[key[0]] > 0.01
    }

    def remove_boilerplate(text, host):
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line for line in lines if (host, trim_line(line)) not in boilerplate_keys
        ]
        return (
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )

    expected = Counter(
        (doc_id, *remove_boilerplate(text, host)) for doc_id, text, host in rows
    )
    assert (
        collect_row_counts(queries.without_boilerplate(spark, corpus_dir)) == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_max_ratio_applies_per_host(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("fleetledger.llm.rows.MAX_BROADCAST_BYTES", broadcast_bytes)
    pages = [
        ("https://www.One.example/a", "menu\nhalf\n\nfirst\nmenu"),
        ("http://one.example/b?x=1", " menu\r\nhalf\n"),
        ("http://one.example", "menu"),
        ("http://one.example/d", "often\noften\noften\n"),
        ("http://two.example/", "menu\nalone"),
        (None, "footer\na"),
        ("not a url", "footer\nb"),
    ]
    docs_df = make_documents_df(
        spark, [(i, text, "en", url) for i, (url, text) in enumerate(pages)]
    )
    host = boilerplate.extract_host("source")
    stripped_df = boilerplate.strip_boilerplate(
        docs_df, host, max_ratio=0.5, min_pages=2
    )
    assert collect_ordered_column(stripped_df, "text") == [
        "half\n\nfirst",
        "half\n",
        "",
        "often\noften\noften\n",
        "menu\nalone",
        "a",
        "b",
    ]


def test_duplicate_group_counts_once_in_line_frequency_and_page_total(spark):
    texts = ["menu\na", "menu\nb", "menu\nc", *["much\ncopied"] * 20]
    docs_df = make_documents_df(spark, enumerate(texts))
    stripped_df = boilerplate.strip_boilerplate(
        docs_df, max_ratio=0.5, copy_group="text"
    )
    assert collect_ordered_column(stripped_df, "text") == ["a", "b", "c", *texts[3:]]
