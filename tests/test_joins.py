"""Tests that skew-aware joins return the same rows as a standard join."""

import pytest

from fleetledger.operators.joins import lookup_join, tiled_join
from tests.builders import values


def test_tiled_join_returns_each_match_once(spark):
    left_df = spark.range(40).selectExpr("least(id % 9, 3) AS key", "id AS left")
    right_df = spark.range(50).selectExpr("greatest(id % 7, 3) AS key", "id AS right")
    joined_df = tiled_join(left_df, right_df, ["key"], rows_per_tile=4)
    assert values(joined_df, "left", "right") == values(
        left_df.join(right_df, "key"), "left", "right"
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        lookup_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])
