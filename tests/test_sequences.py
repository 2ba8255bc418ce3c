"""Tests that sliced operators match a sequential reference regardless of slice boundaries."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import count, desc

from fleetledger.functions.basic import int_divide
from fleetledger.operators import sequences
from fleetledger.operators.medians import exact_median
from tests.builders import values

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture(scope="module")
def rows():
    """Return ordered (key, place, value) rows; about half share a key and a third have nulls."""
    rng = random.Random(3)
    return [
        (
            rng.choice([0, rng.randrange(30)]),
            position,
            rng.choice([None, 1, rng.randrange(-(10**5), 10**5)]),
        )
        for position in range(-150, 150)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows[::-1], "key INT, place INT, value LONG")


@pytest.mark.parametrize("slice_width", [None, 1, 40])
def test_scan_aggregates_preceding_rows(rows, table, slice_width):
    values_by_key, expected = defaultdict(list), []
    for key, position, value in rows:
        preceding = values_by_key[key]
        expected.append(
            (
                position,
                sum(preceding),
                max(preceding, default=None),
                min(preceding, default=None),
            )
        )
        preceding += [] if value is None else [value]
    result_df = sequences.scan(
        table,
        ["key"],
        ["place"],
        slice_by=int_divide("place", slice_width) if slice_width else None,
        total=sequences.total("value"),
        high=sequences.running_max("value"),
        low=sequences.running_min("value"),
    )
    assert values(result_df, "place", "total", "high", "low") == expected


@pytest.mark.parametrize("size", [1, 3, 70])
def test_trailing_values_span_multiple_slices(rows, table, size):
    values_by_key, expected = defaultdict(list), []
    for key, position, value in rows:
        if value is not None:
            expected.append((position, values_by_key[key][-size:]))
            values_by_key[key].append(value)
    result_df = sequences.with_trailing_values(
        table.dropna(), ["key"], ["place"], "value", size, "before"
    )
    assert values(result_df, "place", "before") == expected


def test_rows_are_numbered_without_gaps(rows, table):
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    numbered_df = sequences.number_rows(table, [desc("key"), "place"], "n")
    assert values(numbered_df, "n", "place") == [
        (n, row[1]) for n, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.parametrize(
    ("existing", "first"), [((0, 0), 1), ((-9, -3), 1), ((2**40, 2**40 + 1), 2**40 + 1)]
)
def test_new_keys_are_positive_and_exceed_existing_keys(spark, existing, first):
    new_df = spark.range(3).toDF("place")
    keyed_df = sequences.assign_keys(new_df, spark.range(*existing), "id", ["place"])
    assert values(keyed_df, "place", "id") == [
        (position, first + position) for position in range(3)
    ]


def test_exact_median(rows, table):
    groups = defaultdict(list)
    for key, _, value in rows:
        if value is not None:
            groups[key].append(value)
    expected = sorted((key, statistics.median(group)) for key, group in groups.items())
    counts_df = table.groupBy("key", "value").agg(count("*").alias("n"))
    assert (
        values(exact_median(counts_df, ["key"], "value", "median"), "key", "median")
        == expected
    )
