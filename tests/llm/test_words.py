"""Tests that cached results match uncached results regardless of cache size."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetledger.llm.words import WordCache

CHUNKS = st.lists(st.lists(st.text("abé", max_size=3), unique=True))


def code_points(words):
    return pa.array(
        [list(map(ord, word)) for word in words.to_pylist()], pa.list_(pa.int32())
    )


@settings(database=None, deadline=None)
@given(CHUNKS, st.sampled_from([0, 100, 1 << 20]))
def test_cached_results_match_uncached(chunks, max_bytes):
    cache = WordCache(max_bytes)
    for chunk in chunks:
        words = pa.array(chunk, pa.string())
        assert cache.results(words, code_points) == code_points(words)
