"""Tests that both interval overlap strategies match a brute-force pairwise comparison."""

import random
from datetime import datetime, timedelta

import pytest

from fleetledger.operators.intervals import find_longest_overlaps, to_ticks
from tests.builders import NOW, values

SECOND = timedelta(seconds=1)


def generate_intervals(rng, count):
    """Generate intervals for dense, sparse and whole-second keys, many identical or adjacent."""
    intervals = []
    for label in rng.sample(range(count), count):
        key = rng.choice(["dense", "dense", "sparse", "whole"])
        fractions = [0] if key == "whole" else [0, 0, 0.000001, 0.4, 0.6, 0.999999]
        offset = rng.randrange(400_000 if key == "sparse" else 300) + rng.choice(
            fractions
        )
        duration = rng.choice([0, 1, 2, 5, 5, rng.randrange(30)]) + rng.choice(
            fractions
        )
        if key == "sparse":
            duration *= 1000
        intervals.append(
            (key, NOW + offset * SECOND, NOW + (offset + duration) * SECOND, label)
        )
    return intervals


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("crowd", [0, 20, 10_000], ids=["swept", "mixed", "matched"])
def test_longest_overlaps_match_brute_force(spark, crowd):
    rng = random.Random(11)
    intervals = generate_intervals(rng, 400)
    probes = generate_intervals(rng, 900)
    intervals.append(("old", datetime.min, datetime.min + 3 * SECOND, 0))
    probes += [
        ("old", datetime.min, datetime.min, 900),
        ("dense", NOW - timedelta(days=2), NOW + timedelta(days=2), 901),
        ("unknown", NOW, NOW, 902),
    ]
    expected = []
    for key, start, end, probe_id in probes:
        overlaps = [
            (min(end, interval_end) - max(start, interval_start), label)
            for interval_key, interval_start, interval_end, label in intervals
            if interval_key == key and interval_start <= end and start <= interval_end
        ]
        if overlaps:
            duration, label = min(
                overlaps, key=lambda overlap: (-(overlap[0] // SECOND), overlap[1])
            )
            expected.append((probe_id, len(overlaps), duration // SECOND, label))

    def make_intervals_df(rows, id_column):
        schema = f"key STRING, start TIMESTAMP_NTZ, end TIMESTAMP_NTZ, {id_column} INT"
        df = spark.createDataFrame(rows, schema)
        return df.withColumns({"start": to_ticks("start"), "end": to_ticks("end")})

    probes_df = make_intervals_df(probes, "number")
    overlaps_df = find_longest_overlaps(
        probes_df, make_intervals_df(intervals, "label"), ["key"], crowd
    )
    joined_df = probes_df.join(overlaps_df, ["key", "start", "end"])
    assert values(joined_df, "number", "overlaps", "seconds", "label") == sorted(
        expected
    )
