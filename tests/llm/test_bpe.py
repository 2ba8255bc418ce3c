"""Test byte-level BPE: IDs against tiktoken, offsets against tokenizers, and round trips."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from fleetledger.llm import bpe, queries, vocabularies
from tests.llm import plain
from tests.llm.corpus import (
    collect_row_counts,
    collect_ordered_column,
    make_numbered_documents_df,
    read_rows,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   ​　\0'.-1aéà語😀",
    *["  ", " ", "\n\n", "'s", "'ll", "the", "<|endoftext|>", "é"],
]


@pytest.mark.parametrize("corpus", ["medium_fleet", "odd_corpus", "empty_corpus"])
def test_digests_match_tiktoken(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    encoder = plain.build_tiktoken_encoder()

    def compute_digests(text):
        token_ids = encoder.encode_ordinary(text)
        return (
            len(token_ids),
            plain.sha256(" ".join(map(str, token_ids))),
            plain.sha256(text),
            len(text),
        )

    expected = Counter(
        (doc_id, *compute_digests(text or "")) for doc_id, text in read_rows(corpus_dir)
    )
    assert collect_row_counts(queries.token_digests(spark, corpus_dir)) == expected


def test_ids_and_offsets_with_unusual_whitespace_and_multibyte_characters(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)
    ]
    encoded_df = bpe.encode_texts(make_numbered_documents_df(spark, texts))
    reference_tokenizer = Tokenizer.from_file(
        vocabularies.resolve_vocabulary_path(vocabularies.BYTE_BPE_FILE)
    )
    reference_tokenizer.encode_special_tokens = True
    encoder = plain.build_tiktoken_encoder()
    for row in encoded_df.collect():
        text = texts[row.doc_id]
        assert row.token_ids == encoder.encode_ordinary(text)
        assert (
            list(zip(row.token_starts, row.token_ends))
            == reference_tokenizer.encode(text).offsets
        )
    assert (
        collect_ordered_column(bpe.decode_tokens(encoded_df), "decoded_text") == texts
    )


def test_decodes_truncated_characters_and_unknown_ids(spark):
    emoji_ids = plain.build_tiktoken_encoder().encode_ordinary("😀")
    token_id_lists = [emoji_ids, emoji_ids[:1], None, [], [-1, None, 10**6]]
    encoded_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id long, token_ids array<int>"
    )
    decoded_df = bpe.decode_tokens(encoded_df)
    assert collect_ordered_column(decoded_df, "decoded_text") == [
        "😀",
        "�",
        "",
        "",
        "�" * 3,
    ]
    assert collect_ordered_column(decoded_df, "decoded_bytes")[1] == "😀".encode()[:3]


def test_offsets_can_be_disabled(spark):
    texts = ["Ids alone, déjà vu 😀", None, ""]
    encoded_df = bpe.encode_texts(
        make_numbered_documents_df(spark, texts), offsets=False
    )
    assert encoded_df.columns == ["doc_id", "token_ids"]
    expected = [plain.build_tiktoken_encoder().encode_ordinary(texts[0]), [], []]
    assert collect_ordered_column(encoded_df, "token_ids") == expected


def test_output_column_replaces_passthrough_column_with_same_name(spark):
    encoded_df = bpe.encode_texts(
        make_numbered_documents_df(spark, ["a"]), keep=["token_ids", "text", "tag"]
    )
    assert encoded_df.columns == [
        "text",
        "tag",
        "token_ids",
        "token_starts",
        "token_ends",
    ]
    assert tuple(encoded_df.first()) == ("a", "needless", [64], [0], [1])
