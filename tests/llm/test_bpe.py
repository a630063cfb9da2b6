"""Test byte-pair encoding against the `tokenizers` package."""

import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoreledger.llm.bpe import (
    BytePairCodec,
    decode_documents,
    encode_documents,
    merge_symbols,
)
from shoreledger.llm.pieces import read_tokenizer
from tests.llm.support import sorted_rows, make_documents_df, prose

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"

# Edge cases for pre-tokenization, casing, normalisation and special tokens.
FRAGMENTS = [
    *"aAsStT'.,!<|>19 \n\t\x00\x1c\x85\xa0ÉéßÿµªºİıΣς×²½Ⅷ中😷",
    "\u0301",
    "\u030c",
    "J",
    "=",
    "\u0338",
    "\u2003",
    "\u1100",
    "\u1161",
    "'ll",
    "'re",
    "the",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]


@cache
def codec_and_library(file: str) -> tuple[BytePairCodec, Tokenizer]:
    return BytePairCodec(read_tokenizer(file)), Tokenizer.from_str(read_tokenizer(file))


def reference_round_trip(file: str, text: str | None) -> tuple[list[int], str]:
    tokenizer = codec_and_library(file)[1]
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def assert_matches_reference(file: str, texts: list[str]) -> None:
    codec = codec_and_library(file)[0]
    ids = codec.encode(pa.array(["skipped", *texts])[1:])
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == [
        reference_round_trip(file, text) for text in texts
    ]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert merge_symbols([1, 1, 1], {(1, 1): (0, 2)}) == [2, 1]
    assert merge_symbols([1, 2, 3], {(1, 2): (1, 4), (2, 3): (0, 5)}) == [1, 5]
    assert merge_symbols(
        [1, 2, 3], {(1, 2): (1, 4), (2, 3): (0, 5), (1, 5): (2, 6)}
    ) == [6]
    assert merge_symbols([], {}) == []


@pytest.mark.parametrize("file", [WORDS, BYTES])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_round_trip_matches_reference_for_arbitrary_text(file, texts):
    assert_matches_reference(file, texts)


@pytest.mark.parametrize("file", [WORDS, BYTES])
def test_latin_characters_match_reference_next_to_letters_and_punctuation(file):
    assert_matches_reference(
        file, [f"{c} a{c} {c}a a{c}b. {c}{c}'s" for c in map(chr, range(0x370))]
    )


def test_handles_long_word_and_cache_overflow(monkeypatch):
    monkeypatch.setattr(codec_and_library(WORDS)[0]._pieces, "_max_pieces", 10)
    assert_matches_reference(WORDS, [prose(1, 30_000).replace(" ", "")])
    for seed in range(3):
        assert_matches_reference(WORDS, [prose(seed, 200, "cc")])


@pytest.mark.parametrize("file", [WORDS, BYTES])
def test_encodes_every_row_without_truncation(spark, file):
    rows = [
        (1, "It's 42."),
        (1, "It's 42."),
        (2, None),
        (3, ""),
        (None, " \n"),
        (4, prose(4, 40_000, "bb")),
    ]
    encoded_df = encode_documents(
        make_documents_df(spark, rows), read_tokenizer(file), with_decoded=True
    )
    assert sorted_rows(encoded_df) == sorted_rows(
        (doc_id, *reference_round_trip(file, text)) for doc_id, text in rows
    )


def test_byte_level_decoding_is_lossless_and_skips_invalid_ids(spark):
    rows = list(enumerate(["".join(FRAGMENTS), "", prose(1, 300, "cc")]))
    encoded_df = encode_documents(make_documents_df(spark, rows), read_tokenizer(BYTES))
    invalid_df = spark.sql("VALUES (7L, NULL), (8L, array(-1, 64, NULL, 999999))")
    assert sorted_rows(
        decode_documents(encoded_df.union(invalid_df), read_tokenizer(BYTES))
    ) == sorted_rows([*rows, (7, ""), (8, "a")])


def test_rejects_unsupported_tokenizer_config(spark):
    spec = json.loads(read_tokenizer(WORDS))
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        encode_documents(make_documents_df(spark, []), json.dumps(spec))
