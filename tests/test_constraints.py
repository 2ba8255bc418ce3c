"""Tests for validating user-defined constraints."""

import pytest

from fleetledger.operators.constraints import (
    FLEET_RULES,
    MaxLength,
    NotNull,
    References,
    Unique,
    check_constraints,
)
from fleetledger.plans import ingestion
from tests.builders import values


def test_counts_violations_for_each_rule_type(spark):
    rows = [("x", "a"), ("x", "a"), ("y", "a"), ("x", "😀 "), ("x", "abc"), ("x", None)]
    tables = {
        "used": spark.createDataFrame(rows, "site STRING, code STRING"),
        "known": spark.createDataFrame(
            [("x", "a"), ("x", "a")], "site STRING, code STRING"
        ),
    }
    rules = [
        NotNull("used", "code"),
        MaxLength("used", "code", 2),
        Unique("used", "code", within=("site",)),
        References("used", "code", "known", within=("site",)),
    ]
    assert values(check_constraints(tables, rules), "rule", "n_rows") == [
        ("length", 1),
        ("not_null", 1),
        ("reference", 3),
        ("unique", 1),
    ]


def test_empty_tables_have_no_violations(spark, empty_fleet):
    report_df = ingestion.check_constraints(spark, empty_fleet)
    assert values(report_df, "n_rows") == [0] * len(FLEET_RULES)


def test_rejects_empty_rule_list():
    with pytest.raises(ValueError, match="at least one rule"):
        check_constraints({}, [])
