"""Benchmark decontamination: detect and drop documents that overlap with a benchmark.

Texts are normalized to words separated by single spaces, with A-Z lowercased. A word is a run of ASCII alphanumeric or
non-ASCII bytes. Each sliding window of words in a benchmark item, padded with a space on both sides, becomes one
pattern in a `wu_manber` search. Every task runs the search on its own partition, so no shuffle is needed.

A benchmark that is too large to broadcast is split into parts, at the cost of one document scan per part.
"""

import math
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreledger.llm.documents import document_key, text_or_empty, exclude_documents
from shoreledger.llm.tasks import to_byte_strings, cache_per_worker, split_batches
from shoreledger.llm.wu_manber import PatternSet
from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import skew_join
from shoreledger.sources.workspace import staged

WINDOW_WORDS = 10

# Bytes of benchmark text per broadcast. The lookup tables use about 25 times as much memory on each worker.
PART_BYTES = 8 << 20

_SPACE = ord(" ")
_WORD_BYTES = frozenset((string.ascii_letters + string.digits).encode()) | frozenset(
    range(0x80, 0x100)
)
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else _SPACE for byte in range(256)
).lower()


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return each input row's benchmark overlap: `doc_id`, `document` key, `n_words`, `hit_words` and `item_ids`.

    `hit_words` holds the zero-based positions of the words covered by any matching window. `item_ids` holds the ids of
    the matching `benchmark` items (`item_id`, `text`) as sorted strings. An item shorter than `window_words` is treated
    as a single window.

    Null text in either table has no words. Items with a null id contribute to `hit_words` but not to `item_ids`.
    Duplicate items count once, duplicate documents each produce a row, and empty input produces no rows.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().cast("binary").alias("text")
    ).distinct()
    n_bytes = (
        items.selectExpr("sum(length(text) + nvl(length(item_id), 0))").first()[0] or 0
    )
    n_parts = max(1, math.ceil(n_bytes / part_bytes))

    def search_part(part: int) -> DataFrame:
        part_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part
        )
        return _match_benchmark_items(
            docs, [tuple(item) for item in part_items.collect()], window_words
        )

    overlaps = search_part(0)
    if n_parts > 1:
        extra_overlaps = [
            staged(search_part(part).filter("size(hit_words) > 0"))
            for part in range(1, n_parts)
        ]
        extra_overlaps_by_doc = aggregate_by(
            reduce(DataFrame.union, extra_overlaps),
            ["document"],
            more_words="flatten(collect_set(hit_words))",
            more_ids="flatten(collect_set(item_ids))",
        )
        overlaps = skew_join(overlaps, extra_overlaps_by_doc, ["document"]).withColumns(
            {
                "hit_words": F.expr(
                    "sort_array(array_union(hit_words, nvl(more_words, array())))"
                ),
                "item_ids": F.expr(
                    "sort_array(array_union(item_ids, nvl(more_ids, array())))"
                ),
            }
        )
    return overlaps.select(
        "document.doc_id", "document", "n_words", "hit_words", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents for which `find_overlaps` reports a benchmark match."""
    return exclude_documents(
        docs, find_overlaps(docs, benchmark, window_words).filter("size(hit_words) > 0")
    )


def _match_benchmark_items(
    docs: DataFrame, items: list[tuple[str | None, bytes]], window_words: int
) -> DataFrame:
    get_window_index = cache_per_worker(
        docs.sparkSession, lambda part: _WindowIndex(part, window_words), items
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    **get_window_index().find(to_byte_strings(batch["text"])),
                }
            )

    texts = docs.select(document_key(), text_or_empty())
    key_type = dict(texts.dtypes)["document"]
    return texts.mapInArrow(
        search_batches,
        f"document {key_type}, n_words long, hit_words array<int>, item_ids array<string>",
    )


class _WordBuffer:
    """Normalized texts concatenated into one byte string, each with its own leading space and one after every word."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(
            b"".join(b" %b " % text for text in texts).translate(_NORMALIZATION_TABLE),
            np.uint8,
        )
        text_offsets = np.cumsum([0, *(len(text) + 2 for text in texts)])
        is_word = data != _SPACE
        keep_mask = is_word | np.roll(is_word, 1)
        keep_mask[text_offsets[:-1]] = True
        joined = np.compress(keep_mask, data)

        self.joined = joined.tobytes()
        self.spaces = np.flatnonzero(joined == _SPACE)
        # A text with n words has n + 1 spaces; word i starts at space i.
        self.first_space = np.searchsorted(
            np.flatnonzero(keep_mask & ~is_word), text_offsets
        )
        self.n_words = np.diff(self.first_space) - 1

    def text_of(self, space_indices: np.ndarray) -> np.ndarray:
        """Map each index into `self.spaces` to the index of the text containing that space."""
        return np.searchsorted(self.first_space, space_indices, side="right") - 1


class _WindowIndex:
    """Inverted index from each distinct word window to the benchmark items that contain it."""

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int):
        words = _WordBuffer([text for _, text in items])
        space_indices = np.arange(len(words.spaces))
        item_indices = words.text_of(space_indices)
        widths = np.minimum(words.n_words, window_words)[item_indices]
        is_start = (widths > 0) & (
            space_indices + widths < words.first_space[item_indices + 1]
        )
        item_indices = item_indices[is_start]
        widths = widths[is_start]
        start_spaces = space_indices[is_start]
        starts = words.spaces[start_spaces]
        ends = words.spaces[start_spaces + widths] + 1

        windows = (words.joined[start:end] for start, end in zip(starts, ends))
        pattern_ids = (
            pa.array(windows, pa.large_binary(), size=len(starts))
            .dictionary_encode()
            .indices.to_numpy()
        )
        first_indices = np.unique(pattern_ids, return_index=True)[1]
        self._patterns = PatternSet(
            words.joined, starts[first_indices], ends[first_indices]
        )
        self._widths = widths[first_indices]

        item_ids = sorted({item_id for item_id, _ in items if item_id is not None})
        rank_by_id = {item_id: rank for rank, item_id in enumerate(item_ids)}
        ranks = np.array(
            [rank_by_id.get(item_id, -1) for item_id, _ in items], np.int64
        )[item_indices]
        self._names = pa.array(item_ids, pa.string())
        self._ranks = _collect_sorted_sets(
            pattern_ids[ranks >= 0], ranks[ranks >= 0], len(first_indices)
        )

    def find(self, texts: list[bytes]) -> dict[str, pa.Array]:
        """Search `texts` for indexed windows and return the `n_words`, `hit_words` and `item_ids` columns."""
        words = _WordBuffer(texts)
        coverage_deltas = np.zeros(len(words.spaces), np.int32)
        packed_matches = [np.empty(0, np.int64)]
        for offsets, pattern_ids in self._patterns.occurrences(words.joined):
            start_spaces = np.searchsorted(words.spaces, offsets)
            np.add.at(coverage_deltas, start_spaces, 1)
            np.add.at(coverage_deltas, start_spaces + self._widths[pattern_ids], -1)
            packed_matches.append(
                np.unique(words.text_of(start_spaces) << 32 | pattern_ids)
            )

        hit_spaces = np.flatnonzero(np.cumsum(coverage_deltas, dtype=np.int32))
        hit_text_indices = words.text_of(hit_spaces)
        text_indices, matched_pattern_ids = np.divmod(
            np.unique(np.concatenate(packed_matches)), 1 << 32
        )
        ranks = self._ranks.take(matched_pattern_ids)
        ranks = _collect_sorted_sets(
            text_indices[ranks.value_parent_indices().to_numpy()],
            ranks.flatten().to_numpy(),
            len(texts),
        )
        return {
            "n_words": words.n_words,
            "hit_words": _collect_sorted_sets(
                hit_text_indices,
                hit_spaces - words.first_space[hit_text_indices],
                len(texts),
            ),
            "item_ids": pa.ListArray.from_arrays(
                ranks.offsets, self._names.take(ranks.values)
            ),
        }


def _collect_sorted_sets(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Return the sorted distinct values of each group."""
    group_ids, values = np.divmod(
        np.unique(group_ids.astype(np.int64) << 32 | values), 1 << 32
    )
    offsets = np.searchsorted(group_ids, np.arange(n_groups + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))
