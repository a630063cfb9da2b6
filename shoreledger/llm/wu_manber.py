"""Wu-Manber multi-pattern search over byte strings ("A fast algorithm for multi-pattern searching", 1994).

A window as wide as the shortest pattern slides over the text. Its last block of bytes is looked up in a shift table,
which gives the distance the window can advance without missing a match. When the shift is zero, the block's hash
selects a bucket of patterns, which are filtered by prefix and then compared with the text directly.

The scan is vectorized: each chunk of the text has its own window, and one array operation advances them all.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

# One short pattern would shrink the window for all, so patterns are grouped into length classes with these lower bounds.
_LENGTH_CLASSES = (1, 8, 24)
_MAX_WINDOW_BYTES = 64
_SCAN_CHUNK_BYTES = 512
_CANDIDATE_BATCH_SIZE = 1 << 16

# 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PatternSet:
    """A searchable set of patterns `source[start:end]`, which may overlap and must be non-empty."""

    def __init__(self, source: bytes, starts: Sequence[int], ends: Sequence[int]):
        self._source = source
        self._starts = np.asarray(starts, np.int64)
        self._ends = np.asarray(ends, np.int64)
        lengths = self._ends - self._starts
        uint64_view = _sliding_uint64(source)
        length_classes = (
            np.flatnonzero((low <= lengths) & (lengths < high))
            for low, high in pairwise([*_LENGTH_CLASSES, np.inf])
        )
        self._tables = [
            _SearchTables(
                uint64_view,
                pattern_ids,
                self._starts[pattern_ids],
                min(_MAX_WINDOW_BYTES, int(lengths[pattern_ids].min())),
            )
            for pattern_ids in length_classes
            if len(pattern_ids)
        ]

    def occurrences(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all pattern matches in batches of two parallel arrays: start positions and pattern indices."""
        uint64_view = _sliding_uint64(text)
        source = self._source
        for tables in self._tables:
            for positions, pattern_ids in tables.candidates(uint64_view):
                spans = zip(
                    positions.tolist(),
                    self._starts[pattern_ids].tolist(),
                    self._ends[pattern_ids].tolist(),
                )
                is_match = np.array(
                    [
                        text.startswith(source[start:end], position)
                        for position, start, end in spans
                    ],
                    bool,
                )
                yield positions[is_match], pattern_ids[is_match]


class _SearchTables:
    """Shift table and hash buckets for the first `window_size` bytes of a group of patterns."""

    def __init__(
        self,
        uint64_view: np.ndarray,
        pattern_ids: np.ndarray,
        starts: np.ndarray,
        window_size: int,
    ):
        self._frame = window_size
        self._block = min(8, max(window_size // 2, min(window_size, 3)))
        self._hash_bits = min(26, (16 * window_size * len(starts)).bit_length())
        self._last_block = window_size - self._block
        self._shifts = np.full(1 << self._hash_bits, self._last_block + 1, np.uint8)
        for offset in range(self._last_block + 1):
            self._shifts[self._hashed(uint64_view[starts + offset])] = (
                self._last_block - offset
            )
        keys = self._bucket_and_prefix(uint64_view, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._numbers = pattern_ids[order]

    def candidates(
        self, uint64_view: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate matches in batches of two parallel arrays: start positions and pattern indices."""
        positions = self._stops(uint64_view)
        keys = self._bucket_and_prefix(uint64_view, positions)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, side="right") - bucket_starts
        cumulative_sizes = np.cumsum(bucket_sizes)
        for batch_start in range(0, int(bucket_sizes.sum()), _CANDIDATE_BATCH_SIZE):
            pair_idx = np.arange(
                batch_start,
                min(batch_start + _CANDIDATE_BATCH_SIZE, cumulative_sizes[-1]),
            )
            pos_idx = np.searchsorted(cumulative_sizes, pair_idx, side="right")
            yield positions[pos_idx], self._numbers[
                bucket_starts[pos_idx]
                + pair_idx
                - (cumulative_sizes[pos_idx] - bucket_sizes[pos_idx])
            ]

    def _stops(self, uint64_view: np.ndarray) -> np.ndarray:
        """Scan the text and return the window positions where the shift is zero."""
        n_positions = len(uint64_view) - self._frame + 1
        window_starts = np.arange(0, max(n_positions, 0), _SCAN_CHUNK_BYTES)
        chunk_ends = np.minimum(window_starts + _SCAN_CHUNK_BYTES, n_positions)
        zero_shift_positions = [window_starts[:0]]
        while len(window_starts):
            shifts = self._shifts[
                self._hashed(uint64_view[window_starts + self._last_block])
            ]
            zero_shift_positions.append(window_starts[shifts == 0])
            window_starts = window_starts + np.maximum(shifts, 1)
            in_bounds = window_starts < chunk_ends
            window_starts = window_starts[in_bounds]
            chunk_ends = chunk_ends[in_bounds]
        return np.concatenate(zero_shift_positions)

    def _bucket_and_prefix(
        self, uint64_view: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        return self._hashed(
            uint64_view[starts + self._last_block]
        ) << self._hash_bits | self._hashed(uint64_view[starts])

    def _hashed(self, values: np.ndarray) -> np.ndarray:
        blocks = values & np.uint64((1 << 8 * self._block) - 1)
        return (blocks * _HASH_MULTIPLIER >> np.uint64(64 - self._hash_bits)).view(
            np.int64
        )


def _sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end of the data."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
