"""Byte-level BPE encoding and decoding over Arrow batches, using the ``tokenizers`` library.

Texts are split where whitespace follows a non-whitespace character. The pre-tokenizer pattern never
matches across such a boundary, so each distinct fragment is encoded only once. No shuffle occurs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from fleetledger.llm import arrays
from fleetledger.llm.tasks import Columns, annotate, get_texts
from fleetledger.llm.vocabularies import BYTE_BPE_FILE, resolve_vocabulary_path
from fleetledger.llm.words import WordCache, TokenizedTexts

_TOKEN_IDS_SCHEMA = "token_ids array<int>"
_ENCODED_SCHEMA = f"{_TOKEN_IDS_SCHEMA}, token_starts array<int>, token_ends array<int>"
_DECODED_SCHEMA = "decoded_bytes binary"
_CHUNK_BYTES = 1 << 20
_FRAGMENTS_PER_CALL = 2048
# Unicode whitespace code points outside the ASCII range.
_NON_ASCII_WHITESPACE = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def encode_texts(
    documents_df: DataFrame,
    *,
    offsets: bool = True,
    keep: Sequence[str] = ("doc_id",),
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode text as ``token_ids``, plus ``token_starts`` and ``token_ends`` if ``offsets`` is set.

    Offsets are in code points; if a character is split across tokens, each token spans the whole
    character. Null and empty texts produce no tokens, long texts are never truncated, and special
    token strings are encoded as plain text. Rows are processed independently, so duplicates and
    null ids pass through. An output column replaces a ``keep`` column of the same name. Empty input
    returns no rows.
    """
    codec = _broadcast_codec(documents_df, tokenizer_dir)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return codec.value.encode(get_texts(batch), offsets)

    return annotate(
        documents_df,
        keep,
        encode_batch,
        _ENCODED_SCHEMA if offsets else _TOKEN_IDS_SCHEMA,
        chunk_size=_CHUNK_BYTES,
    )


def decode_tokens(
    encoded_df: DataFrame,
    *,
    keep: Sequence[str] = ("doc_id",),
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Decode each row's ``token_ids`` into ``decoded_bytes`` and ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, which restores characters split across tokens. An
    incomplete trailing character is preserved in the bytes and replaced with U+FFFD in the text.
    A null list is treated as empty; a null or unknown id decodes as U+FFFD.
    """
    codec = _broadcast_codec(encoded_df, tokenizer_dir)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return codec.value.decode(batch["token_ids"])

    return _with_decoded_text(
        annotate(encoded_df, keep, decode_batch, _DECODED_SCHEMA, column="token_ids")
    )


def encode_and_decode(
    documents_df: DataFrame,
    *,
    offsets: bool = True,
    keep: Sequence[str] = ("doc_id",),
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Compute the output columns of :func:`encode_texts` and :func:`decode_tokens` in one pass."""
    codec = _broadcast_codec(documents_df, tokenizer_dir)

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        encoded = codec.value.encode(get_texts(batch), offsets)
        return {**encoded, **codec.value.decode(encoded["token_ids"])}

    schema = f"{_ENCODED_SCHEMA if offsets else _TOKEN_IDS_SCHEMA}, {_DECODED_SCHEMA}"
    round_trip_df = annotate(
        documents_df, keep, round_trip_batch, schema, chunk_size=_CHUNK_BYTES
    )
    return _with_decoded_text(round_trip_df)


def build_char_to_byte_map() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents.

    Printable Latin-1 characters represent themselves; other bytes use code points starting at 256.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)).difference(printable))
    remapped = {chr(256 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


class _Codec:
    """BPE codec that lazily builds its tokenizer and lookup tables from JSON on each worker."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._memo = WordCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _token_bytes(self) -> pa.BinaryArray:
        """Token bytes indexed by token id, with a final U+FFFD entry for unknown ids."""
        char_to_byte = build_char_to_byte_map()
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        token_bytes = [
            bytes(char_to_byte[character] for character in token) for token in tokens
        ]
        return pa.array([*token_bytes, "\N{REPLACEMENT CHARACTER}".encode()])

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        return pc.binary_length(self._token_bytes).to_numpy()

    def encode(self, texts: pa.StringArray, with_offsets: bool = True) -> Columns:
        data, text_offsets = arrays.from_string_array(texts)
        fragments = _split_into_fragments(data, text_offsets)
        ids_by_fragment = self._memo.results(
            fragments.vocabulary, self._encode_fragments
        )
        ids, fragment_offsets = arrays.from_list_array(
            ids_by_fragment.take(fragments.ids)
        )
        offsets = fragment_offsets[fragments.offsets]
        if not with_offsets:
            return {"token_ids": arrays.to_list_array(ids, offsets)}

        cumulative_chars = arrays.lengths_to_offsets((data & 0xC0) != 0x80)
        token_offsets = arrays.lengths_to_offsets(self._token_sizes[ids])
        text_start = np.repeat(cumulative_chars[text_offsets[:-1]], np.diff(offsets))
        columns = {
            "token_ids": ids,
            "token_starts": cumulative_chars[token_offsets[:-1] + 1] - 1 - text_start,
            "token_ends": cumulative_chars[token_offsets[1:]] - text_start,
        }
        return {
            name: arrays.to_list_array(values.astype(np.int32), offsets)
            for name, values in columns.items()
        }

    def decode(self, token_ids: pa.ListArray) -> Columns:
        unknown_id = len(self._token_bytes) - 1
        ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._token_bytes.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, token_offsets = arrays.from_string_array(token_bytes)
        offsets = arrays.lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        return {
            "decoded_bytes": arrays.to_string_array(
                data, token_offsets[offsets], pa.binary()
            )
        }

    def _encode_fragments(self, fragments: pa.StringArray) -> pa.ListArray:
        encoded_ids: list[int] = []
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            batch = fragments.slice(start, _FRAGMENTS_PER_CALL).to_pylist()
            encoded_ids += self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            ).ids
        ids = np.array(encoded_ids, np.int32)
        token_offsets = arrays.lengths_to_offsets(self._token_sizes[ids])
        _, fragment_offsets = arrays.from_string_array(fragments)
        if token_offsets[-1] != fragment_offsets[-1]:
            raise ValueError(
                "The tokenizer adds or drops bytes, so it is not plain byte-level BPE"
            )
        return arrays.to_list_array(
            ids, np.searchsorted(token_offsets, fragment_offsets)
        )


def _split_into_fragments(data: np.ndarray, text_offsets: np.ndarray) -> TokenizedTexts:
    """Split texts before each space or line feed that is not preceded by whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    boundaries_after_multibyte = np.flatnonzero(is_boundary[1:] & (data > 0x7F)) + 1
    for code_point in _NON_ASCII_WHITESPACE:
        positions = boundaries_after_multibyte
        for distance, byte in enumerate(reversed(chr(code_point).encode()), start=1):
            positions = positions[data[positions - distance] == byte]
        is_boundary[positions] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return TokenizedTexts.of(
        arrays.to_string_array(data, boundaries, pa.string()),
        np.searchsorted(boundaries, text_offsets),
    )


def _broadcast_codec(df: DataFrame, tokenizer_dir: str | None) -> Broadcast[_Codec]:
    definition = Path(resolve_vocabulary_path(BYTE_BPE_FILE, tokenizer_dir)).read_text(
        encoding="utf-8"
    )
    return df.sparkSession.sparkContext.broadcast(_Codec(definition))


def _with_decoded_text(decoded_df: DataFrame) -> DataFrame:
    text = make_valid_utf8(col("decoded_bytes").cast("string"))
    return decoded_df.withColumn("decoded_text", text)
