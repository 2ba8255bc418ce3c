"""Dictionary-encode the words in a chunk of texts so expensive work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetledger.llm.arrays import (
    to_string_array,
    from_string_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)

_BLANK = ord(" ")
_BLANK_ASCII_PUNCTUATION = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _BLANK for byte in range(256)
)
# UTF-8 encodings of the Latin-1, General Punctuation and CJK punctuation ranges, as
# (lead byte, min second byte, max second byte, length in bytes).
_MULTIBYTE_PUNCTUATION = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x80, 3),
    (0xE3, 0x80, 0x80, 3),
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a chunk of texts.

    The words of text ``t`` are ``vocabulary[ids[offsets[t]:offsets[t + 1]]]``.
    """

    vocabulary: pa.StringArray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.StringArray, offsets: np.ndarray) -> TokenizedTexts:
        """Build an instance by dictionary-encoding ``words``."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_row_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across chunks."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return vocab_hashes[self.ids]

    def totals(self, vocab_values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Look up each word's entry in ``vocab_values`` and return the sum per text."""
        return row_sums(vocab_values[self.ids], self.offsets, dtype)


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    data, byte_offsets = from_string_array(tokens)
    empty_indices = np.flatnonzero(byte_offsets[1:] == byte_offsets[:-1])
    offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
    words = to_string_array(data, np.delete(byte_offsets, empty_indices), pa.string())
    return TokenizedTexts.of(words, offsets - np.searchsorted(empty_indices, offsets))


def split_normalized_words(texts: pa.StringArray) -> TokenizedTexts:
    """Split texts into lowercase words, treating punctuation and ASCII symbols as whitespace."""
    lowercased, offsets = from_string_array(pc.utf8_lower(texts))
    data = np.frombuffer(
        bytearray(lowercased).translate(_BLANK_ASCII_PUNCTUATION), np.uint8
    )
    for lead_byte, min_second, max_second, width in _MULTIBYTE_PUNCTUATION:
        starts = np.flatnonzero(data == lead_byte)
        starts = starts[
            (data[starts + 1] >= min_second) & (data[starts + 1] <= max_second)
        ]
        data[starts[:, None] + np.arange(width)] = _BLANK
    return split_words(to_string_array(data, offsets, pa.string()))


class WordCache:
    """Size-limited cache of per-word results. Frequent words appear early, so nothing is evicted.

    The compute function is not stored because it is usually bound to the cache's owner. That
    reference cycle would keep a finished job's vocabulary in worker memory while the next job
    builds its own.
    """

    def __init__(self, max_bytes: int = 16 << 20) -> None:
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results: list[pa.Array] = []

    def results(
        self,
        distinct_words: pa.StringArray,
        compute: Callable[[pa.StringArray], pa.Array],
    ) -> pa.Array:
        """Return one result per word, calling ``compute`` for cache misses.

        ``compute`` must be the same function on every call.
        """
        match_indices = pc.index_in(self._words, value_set=distinct_words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        computed = compute(new_words)
        cached = [results.filter(match_indices.is_valid()) for results in self._results]

        total_bytes = sum(
            array.nbytes for array in (self._words, new_words, *self._results, computed)
        )
        if total_bytes <= self._max_bytes:
            self._words = pa.concat_arrays([self._words, new_words])
            self._results = [pa.concat_arrays([*self._results, computed])]
        result_indices = np.empty(len(distinct_words), np.int64)
        result_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(result_indices)
        )
        return pa.concat_arrays([*cached, computed]).take(result_indices)
