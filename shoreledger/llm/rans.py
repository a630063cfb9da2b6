"""A static range asymmetric numeral system (rANS) codec for blocks of token ids.

Each block is split into segments. Within a segment, `LANES` interleaved coders process the ids round-robin and share
one stream of 32-bit words (Giesen, "Interleaved entropy coders", 2014). Each segment has a checksum and a checkpoint
holding its stream offset and coder states. Segments can therefore be decoded independently, and each coding step is
vectorized across all segments of a block.
"""

import zlib
from typing import NamedTuple

import numpy as np

# Frequencies sum to 2**SCALE_BITS.
SCALE_BITS = 20
LANES = 32
STEPS = 1024
SEGMENT_IDS = LANES * STEPS

_SCALE = 1 << SCALE_BITS

# States stay in [2**31, 2**63), so they fit in a signed 64-bit integer and renormalize by whole words.
_STATE_BITS = 63
_WORD_BITS = 32
_STATE_LOWER_BOUND = 1 << (_STATE_BITS - _WORD_BITS)

CHECKPOINT_DTYPE = np.dtype(
    [
        ("first_word", "<i8"),
        ("states", "<i8", LANES),
        ("n_ids", "<u4"),
        ("crc32", "<u4"),
    ]
)


class EncodedBlock(NamedTuple):
    """Encoded token ids: one `CHECKPOINT_DTYPE` record per segment, and the little-endian words of all segments."""

    checkpoints: bytes
    words: bytes


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale token counts to frequencies that sum to `2**SCALE_BITS`, with a minimum of one for every observed id."""
    is_observed = counts > 0
    remaining_slots = _SCALE - int(is_observed.sum())
    if remaining_slots < 0:
        raise ValueError(f"more than {_SCALE} different ids")
    frequencies = is_observed + (
        counts / max(counts.sum(), 1) * remaining_slots
    ).astype(np.int64)
    frequencies[counts.argmax()] += _SCALE - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes blocks using a fixed frequency table from `normalize_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        # An extra id pads the last segment. Its frequency spans the full range, so encoding it leaves the state unchanged.
        self._padding = len(frequencies)
        self._frequency = np.append(frequencies, _SCALE)
        self._first_slot = np.append(np.cumsum(frequencies) - frequencies, 0)
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=np.min_scalar_type(self._padding)),
            frequencies,
        )

    def encode(self, ids: np.ndarray) -> EncodedBlock:
        """Encode a non-empty array of token ids. Every id must have a non-zero frequency."""
        segments = np.split(ids, range(SEGMENT_IDS, len(ids), SEGMENT_IDS))
        grid = np.full(
            (len(segments), _num_steps(len(segments[0])), LANES),
            self._padding,
            np.int32,
        )
        grid.reshape(-1)[: len(ids)] = ids
        words = np.empty(grid.shape, "<u4")
        is_written = np.empty(grid.shape, bool)
        states = np.full((len(segments), LANES), _STATE_LOWER_BOUND)
        # rANS decodes in LIFO order, so encode the ids in reverse.
        for step in reversed(range(grid.shape[1])):
            symbols = grid[:, step].astype(np.intp)
            frequency = self._frequency.take(symbols)
            needs_renorm = is_written[:, step] = (
                states >> (_STATE_BITS - SCALE_BITS) >= frequency
            )
            words[:, step] = states
            with np.errstate(divide="raise"):
                quotient, remainder = np.divmod(
                    states >> needs_renorm * _WORD_BITS, frequency
                )
            states = (
                (quotient << SCALE_BITS) + remainder + self._first_slot.take(symbols)
            )

        n_words = is_written.sum(axis=(1, 2))
        checkpoints = np.empty(len(segments), CHECKPOINT_DTYPE)
        checkpoints["first_word"], checkpoints["states"] = (
            np.cumsum(n_words) - n_words,
            states,
        )
        checkpoints["n_ids"], checkpoints["crc32"] = list(map(len, segments)), list(
            map(_crc32, segments)
        )
        return EncodedBlock(
            checkpoints.tobytes(), np.compress(is_written.reshape(-1), words).tobytes()
        )

    def decode(self, block: EncodedBlock, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `end`) of a block, decoding only the segments that contain them.

        Raises ValueError if a decoded segment does not match its checksum.
        """
        first_segment, start_offset = divmod(start, SEGMENT_IDS)
        checkpoints = np.frombuffer(block.checkpoints, CHECKPOINT_DTYPE)[
            first_segment : (end - 1) // SEGMENT_IDS + 1
        ]
        # Finished coders keep reading, so append a padding word to keep reads valid even if the stream is empty.
        words = np.append(np.frombuffer(block.words, "<u4"), np.uint32(0))
        states = checkpoints["states"].copy()
        last_read = checkpoints["first_word"][:, None] - 1
        grid = np.empty(
            (len(checkpoints), _num_steps(checkpoints["n_ids"][0]), LANES), "<u4"
        )
        for step in range(grid.shape[1]):
            slots = states & (_SCALE - 1)
            symbols = grid[:, step] = self._id_of_slot.take(slots).astype(np.intp)
            states = (
                self._frequency.take(symbols) * (states >> SCALE_BITS)
                + slots
                - self._first_slot.take(symbols)
            )
            needs_renorm = (states < _STATE_LOWER_BOUND).astype(np.int64)
            word_offsets = last_read + needs_renorm.cumsum(axis=1)
            states = states << needs_renorm * _WORD_BITS | needs_renorm * words.take(
                word_offsets, mode="clip"
            )
            last_read = word_offsets[:, -1:]

        for segment_index, (segment, checkpoint) in enumerate(
            zip(grid, checkpoints), first_segment
        ):
            if (
                _crc32(segment.reshape(-1)[: checkpoint["n_ids"]])
                != checkpoint["crc32"]
            ):
                raise ValueError(
                    f"segment {segment_index} of a block does not match its checksum"
                )
        return grid.reshape(-1)[start_offset : start_offset + end - start]


def _num_steps(n_ids: int) -> int:
    return min(STEPS, (int(n_ids) + LANES - 1) // LANES)


def _crc32(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
