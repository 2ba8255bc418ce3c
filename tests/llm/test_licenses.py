"""Test license detection on injected notices and against brute-force scoring of every span."""

import itertools
import random
from collections import Counter

import pytest

from fleetledger.llm import licenses, queries
from fleetledger.llm.__main__ import main
from fleetledger.llm.license_templates import LicenseTemplate, load_standard_templates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    replace_random_words,
    collect_ordered_column,
    make_numbered_documents_df,
    generate_text,
)


def collect_license_ids(scanned_df):
    return [
        [match.license_id for match in matches]
        for matches in collect_ordered_column(scanned_df, "matches")
    ]


def test_each_template_matches_only_its_own_license(spark):
    templates = load_standard_templates()
    texts = [
        f"{generate_text(i, 30)}\n{template.text.upper()}\n{generate_text(i, 9)}"
        for i, template in enumerate(templates)
    ]
    scanned_df = licenses.scan_licenses(make_numbered_documents_df(spark, texts))
    assert collect_license_ids(scanned_df) == [
        [template.license_id] for template in templates
    ]
    best_matches = [
        matches[0] for matches in collect_ordered_column(scanned_df, "matches")
    ]
    assert {(match.start, match.dice) for match in best_matches} == {(30, 1)}


def test_detects_variants_and_multiple_licenses_but_ignores_mentions(spark):
    mit_text = next(
        template.text
        for template in load_standard_templates()
        if template.license_id == "MIT"
    )
    cases = [
        (" * " + replace_random_words(mit_text, 0, 6).replace("\n", "\n * "), ["MIT"]),
        ("Licenced under the “Apache Licence”, v. 2.0", ["Apache-2.0"]),
        (
            "Released under CC BY-SA 4.0. Licensed under the ISC License",
            ["CC-BY-SA-4.0", "ISC"],
        ),
        ("We argued about the MIT License and all rights of the author.", []),
        ("All rights", []),
        ("reserved", []),
    ]
    scanned_df = licenses.scan_licenses(
        make_numbered_documents_df(spark, [text for text, _ in cases])
    )
    assert collect_license_ids(scanned_df) == [expected for _, expected in cases]


def test_detects_long_license_terms_without_header(spark):
    clauses = {
        "Apache-2.0": "Grant of Patent License",
        "CC0-1.0": "Public License Fallback",
        "GFDL-1.3": "COPYING IN QUANTITY",
        "GPL-2.0": "END OF TERMS AND CONDITIONS",
        "GPL-3.0": "Conveying Non-Source Forms",
        "LGPL-2.1": "work that uses the Library",
        "LGPL-3.0": "Combined Libraries",
        "MPL-2.0": "Distribution of a Larger Work",
    }
    terms = {
        license_id: text
        for license_id, text in load_standard_templates()
        if license_id in clauses and clauses[license_id] in text
    }
    assert terms.keys() == clauses.keys()
    texts = [replace_random_words(text, 0, 10) for text in terms.values()]
    assert collect_license_ids(
        licenses.scan_licenses(make_numbered_documents_df(spark, texts))
    ) == [[license_id] for license_id in terms]


def test_distinguishes_gnu_license_headers(spark):
    header = (
        "This {0} is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU {1} Public License as published by the Free Software Foundation, either version "
        "{2} of the License, or (at your option) any later version. This {0} is distributed in the "
        "hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
        "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} Public License "
        "for more details."
    )
    variants = {
        "AGPL-3.0": ("Affero General", "3"),
        "GPL-2.0": ("General", "2"),
        "GPL-3.0": ("General", "3"),
        "LGPL-2.1": ("Lesser General", "2.1"),
        "LGPL-3.0": ("Lesser General", "3"),
    }
    cases = list(itertools.product(variants, ["program", "library"]))
    texts = [
        header.format(work_type, *variants[license_id])
        for license_id, work_type in cases
    ]
    assert collect_license_ids(
        licenses.scan_licenses(make_numbered_documents_df(spark, texts))
    ) == [[license_id] for license_id, _ in cases]


def test_size_pruning_preserves_best_match(spark):
    def get_bigrams(words):
        return set(itertools.pairwise(words))

    def compute_best_dice(text):
        words = text.split()
        bigram_sets = [
            get_bigrams(words[start:end])
            for start, end in itertools.combinations(range(len(words) + 1), 2)
        ]
        scores = [
            2
            * len(span_bigrams & template_bigrams)
            / (len(span_bigrams) + len(template_bigrams))
            for template_bigrams in (
                get_bigrams(template.text.split()) for template in templates
            )
            for span_bigrams in bigram_sets
        ]
        return max((score for score in scores if score >= 0.6), default=0)

    rng = random.Random(0)
    templates = [LicenseTemplate(str(i), generate_text(i, 4 + 5 * i)) for i in range(6)]
    texts = [
        f"{generate_text(50 + i, 5)} {replace_random_words(rng.choice(templates).text, i, i % 4)} {generate_text(i + 999, 5)}"
        for i in range(120)
    ]
    scanned_df = licenses.scan_licenses(
        make_numbered_documents_df(spark, texts), templates, min_dice=0.6
    )
    assert collect_ordered_column(scanned_df, "dice") == pytest.approx(
        list(map(compute_best_dice, texts))
    )


def test_tie_breaking_and_templates_without_bigrams(spark):
    templates = [
        LicenseTemplate("b", "use it freely"),
        LicenseTemplate("a", "Use it, freely"),
        LicenseTemplate("c", "use"),
    ]
    assert collect_license_ids(
        licenses.scan_licenses(
            make_numbered_documents_df(spark, ["use it freely"]), templates
        )
    ) == [["a"]]
    assert collect_license_ids(
        licenses.scan_licenses(make_numbered_documents_df(spark, ["use it freely"]), [])
    ) == [[]]


def test_handles_edge_case_rows(spark, odd_corpus, empty_corpus):
    matches_df = queries.license_matches(spark, odd_corpus).select(
        "doc_id", "license_id"
    )
    assert collect_row_counts(matches_df) == Counter(
        (row[0], "MIT" if row[0] == 8 else None) for row in EDGE_CASE_ROWS
    )
    assert queries.license_matches(spark, empty_corpus).collect() == []


def test_cli_writes_result_to_parquet(spark, odd_corpus, tmp_path):
    main(["license_matches", odd_corpus, str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(EDGE_CASE_ROWS)
