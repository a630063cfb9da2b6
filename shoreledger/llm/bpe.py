"""Byte-pair encoding and decoding from a tokenizer file, without a shuffle.

A word's symbols form a doubly linked list, and a min-heap holds candidate merges ordered by rank, then by position.
Entries invalidated by a neighbouring merge are skipped when popped (lazy deletion), so a word of n symbols takes
O(n log n) steps. Decoding concatenates the vocabulary's strings.

Normalisation and pre-tokenization depend on Unicode tables that vary between libraries. Only those two steps are
delegated to the `tokenizers` package, so that the token ids match those the model was trained on.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoreledger.llm.documents import text_or_empty
from shoreledger.llm.pieces import (
    BYTE_TO_UNICODE,
    MAX_CACHED_LENGTH,
    PieceEncoder,
    has_literal_added_tokens,
)
from shoreledger.llm.tasks import cache_per_worker, split_batches, to_strings

# Maps a pair of token ids to (merge rank, merged token id).
Merges = dict[tuple[int, int], tuple[int, int]]

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_WORD_CACHE_SIZE = 1 << 16
_NO_SYMBOL = -1


def encode_documents(
    docs: DataFrame, tokenizer_json: str, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and the token `ids` of the full text for each input row, without adding special tokens.

    `with_decoded` adds a `decoded` column with the round-tripped text. Null text yields no tokens, a null `doc_id` is
    passed through, duplicate rows are each encoded, and empty input yields no rows.
    """
    _check_supported(json.loads(tokenizer_json))
    get_codec = cache_per_worker(docs.sparkSession, BytePairCodec, tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids = get_codec().encode(batch["text"])
            decoded = {"decoded": get_codec().decode(ids)} if with_decoded else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    return texts.mapInArrow(
        encode,
        "doc_id long, ids array<int>" + (", decoded string" if with_decoded else ""),
    )


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return `doc_id` and the `text` decoded from `ids`, including special tokens. Null and unknown ids are skipped."""
    _check_supported(json.loads(tokenizer_json))
    get_codec = cache_per_worker(encoded.sparkSession, BytePairCodec, tokenizer_json)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    vocab_size = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    known_ids = F.expr(
        f"filter(nvl(ids, array()), id -> id >= 0 AND id < {vocab_size})"
    )
    return encoded.select("doc_id", decode(known_ids).alias("text"))


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply BPE merges to a word's symbols until no more apply."""
    # A single sentinel terminates both ends of the list: it follows the last symbol and is also at index -1.
    symbols = [*symbols, _NO_SYMBOL]
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols) + 1))
    heap = [
        (merge, left)
        for left, merge in enumerate(map(merges.get, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    while heap:
        merge, left = heappop(heap)
        right = next_index[left]
        if merges.get((symbols[left], symbols[right])) is not merge:
            continue
        merged = symbols[left] = merge[1]
        symbols[right] = _NO_SYMBOL
        previous = prev_index[left]
        following = next_index[right]
        next_index[left], prev_index[following] = following, left
        if merge := merges.get((symbols[previous], merged)):
            heappush(heap, (merge, previous))
        if merge := merges.get((merged, symbols[following])):
            heappush(heap, (merge, left))
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class BytePairCodec:
    """Encodes and decodes Arrow arrays using the vocabulary and merges of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self._id_of = spec["model"]["vocab"]
        self._word_end = spec["model"].get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self._merges = {
            (self._id_of[left], self._id_of[right]): (rank, self._id_of[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._cached_word = lru_cache(_WORD_CACHE_SIZE)(self._encode_word)
        self._pieces = PieceEncoder(spec, self._encode_text, self._encode_word)

        # Without a decoder, the raw vocabulary tokens are joined with spaces.
        self._restores_bytes = spec["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (self._id_of | self._added).items()
        }
        to_bytes = _token_to_bytes if self._restores_bytes else str.encode
        self._strings = pa.array(
            [
                to_bytes(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each non-null text as a list of token ids."""
        ids, offsets = self._pieces.encode(texts)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self._strings.take(ids.values))
        if self._restores_bytes:
            return pa.array(to_strings(pc.binary_join(tokens, b"")), pa.string())
        return pc.binary_join(tokens, b" ").view(pa.string())

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for part in self._around_added.split(text):
            if part in self._added:
                ids.append(self._added[part])
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part)
                    if self._normalizer is not None
                    else part
                )
                for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                    ids += (
                        self._cached_word(word)
                        if len(word) <= MAX_CACHED_LENGTH
                        else self._encode_word(word)
                    )
        return ids

    def _encode_word(self, word: str) -> list[int]:
        symbols = map(self._id_of.get, [*word[:-1], word[-1:] + self._word_end])
        return merge_symbols(
            [symbol for symbol in symbols if symbol is not None], self._merges
        )


_UNICODE_TO_BYTE = {chr(character): byte for byte, character in BYTE_TO_UNICODE.items()}


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_UNICODE_TO_BYTE.get, token))
        if _UNICODE_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _check_supported(spec: dict) -> None:
    """Fail fast, before any task starts, if this codec cannot reproduce the tokenizer's ids or decoded text."""
    model, decoder = spec["model"], spec["decoder"]
    unsupported_features = {
        "a model other than BPE": model.get("type") != "BPE",
        "no pre-tokenizer": spec["pre_tokenizer"] is None,
        "a decoder other than ByteLevel": decoder is not None
        and decoder["type"] != "ByteLevel",
        "added tokens with matching options": not has_literal_added_tokens(spec),
        **{option: model.get(option) for option in _UNSUPPORTED_OPTIONS},
    }
    if found := [
        feature for feature, is_present in unsupported_features.items() if is_present
    ]:
        raise ValueError(f"unsupported tokenizer: it has {', '.join(found)}")
