"""Batch tokenization with a per-worker cache, so that tokenizer cost scales with the number of distinct words.

If a tokenizer splits text into words and drops whitespace, a text's token ids are the concatenated ids of its pieces.
Each batch is therefore split into pieces with vectorized operations, only cache misses are tokenized, and the ids are
reassembled in order. Any other tokenizer falls back to encoding whole texts.
"""

import os
import re
import string
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from shoreledger.llm.tasks import from_flat_bytes, to_byte_strings, to_flat_bytes

Encode = Callable[[str], list[int]]

# Default per-worker cache size, which uses 70 MB. Long pieces rarely repeat and are not cached.
MAX_CACHED_PIECES = 500_000
MAX_CACHED_LENGTH = 48

# Pipeline steps, in tokenizer file format, for which splitting a text into pieces is known to preserve its token ids.
_WORDWISE_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# For a run of Latin-1 letters, those steps reduce to lowercasing and byte-level encoding.
_PLAIN_WORD = re.compile(r"[ \n]?([A-Za-zÀ-ÖØ-öø-ÿ]+)")

# Byte-level vocabularies map visible Latin-1 bytes to themselves and all other bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = {byte: byte for byte in range(256)} | {
    byte: 256 + n for n, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def read_tokenizer(file: str, folder: str | None = None) -> str:
    """Read a tokenizer file's JSON. Relative paths resolve against `folder`, which defaults to `TOKENIZER_DIR`."""
    return Path(folder or os.environ.get("TOKENIZER_DIR", ""), file).read_text(
        encoding="utf-8"
    )


def has_literal_added_tokens(spec: dict) -> bool:
    """Return whether all of the tokenizer's added tokens are matched literally, anywhere in the raw text."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return not any(
        token[option] for token in spec["added_tokens"] for option in options
    )


class PieceEncoder:
    """Encodes batches of texts as token ids.

    `encode_text` tokenizes arbitrary text. `encode_word` takes one word that is already normalized and byte-level encoded.
    """

    def __init__(
        self,
        spec: dict,
        encode_text: Encode,
        encode_word: Encode,
        max_pieces: int = MAX_CACHED_PIECES,
    ):
        self._encode_text = encode_text
        self._encode_word = encode_word
        self._max_pieces = max_pieces
        added_token_chars = set(
            "".join(token["content"] for token in spec["added_tokens"])
        )
        self._is_wordwise = (
            all(spec[step] == settings for step, settings in _WORDWISE_STEPS.items())
            and has_literal_added_tokens(spec)
            and added_token_chars.isdisjoint(string.whitespace)
        )
        self._is_space = _byte_class_table(string.whitespace)
        self._is_letter = _byte_class_table(string.ascii_letters)
        self._is_mark = _byte_class_table(
            set(string.punctuation + string.digits) - added_token_chars
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts. Return the concatenated token ids, and each text's start offset plus the end offset."""
        if self._is_wordwise:
            packed, offsets = self._by_pieces(*to_flat_bytes(texts))
        else:
            encoded = [
                _pack_ids(self._encode_text(text.decode(errors="replace")))
                for text in to_byte_strings(texts)
            ]
            packed, offsets = to_flat_bytes(pa.array(encoded, pa.large_binary()))
        return packed.view(np.int32), offsets // 4

    def _by_pieces(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode piece by piece, splitting at text boundaries, whitespace, and punctuation or a digit after a letter."""
        raw = data.tobytes()
        is_space, is_letter, is_punct_or_digit = (
            np.frombuffer(raw.translate(table), bool)
            for table in (self._is_space, self._is_letter, self._is_mark)
        )
        is_boundary = np.append(is_space, True)
        is_boundary[1:-1] |= is_letter[:-1] & is_punct_or_digit[1:]
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)

        pieces = from_flat_bytes(data, piece_offsets).dictionary_encode()
        if len(self._known) > self._max_pieces:
            # Pieces first seen later tend to be rarer, so evict the newest entries until the cache is 75% full.
            for _ in range(len(self._known) - self._max_pieces * 3 // 4):
                self._known.popitem()
        get_cached = self._known.get
        encoded = [
            get_cached(piece) or self._learn(piece)
            for piece in to_byte_strings(pieces.dictionary)
        ]
        packed, packed_offsets = to_flat_bytes(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        return packed, packed_offsets[np.searchsorted(piece_offsets, text_offsets)]

    def _learn(self, piece: bytes) -> bytes:
        text = piece.decode(errors="replace")
        if word_match := _PLAIN_WORD.fullmatch(text):
            word = word_match[1].lower()
            byte_level_word = (
                word
                if word.isascii()
                else word.encode().decode("latin-1").translate(BYTE_TO_UNICODE)
            )
            ids = self._encode_word(byte_level_word)
        else:
            ids = self._encode_text(text)
        packed = _pack_ids(ids)
        if len(piece) <= MAX_CACHED_LENGTH:
            self._known[piece] = packed
        return packed


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _byte_class_table(characters: str | set[str]) -> bytes:
    """Build a `bytes.translate` table that maps the given ASCII characters to 1 and all other bytes to 0."""
    return bytes(chr(byte) in characters for byte in range(256))
