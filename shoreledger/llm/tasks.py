"""Helpers for Python code that processes Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from shoreledger.session import apply_defaults

Built = TypeVar("Built")

# Text is processed in batches of roughly this many bytes to bound task memory.
MAX_BATCH_BYTES = 2 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the deployment already configures it.

    An executor holds several off-heap copies of each batch and does not release that memory.
    """
    apply_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_BATCH_BYTES)}
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Built], source: Any
) -> Callable[[], Built]:
    """Broadcast `source` and return a task-side getter that lazily computes and caches `factory(source)`.

    A Python worker reuses broadcast values across tasks, so the built object and its internal caches persist too.
    Also calls `configure_arrow_batch_size` to leave memory for those caches.
    """
    configure_arrow_batch_size(spark)
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["source"])
        return state["built"]

    return get_or_create


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their start offsets plus the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert `to_flat_bytes` for data of any dtype. `offsets` are in elements of `data`, not bytes."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Convert non-null texts to UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def to_strings(texts: pa.Array) -> list[str]:
    """Convert non-null texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in to_byte_strings(texts)]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `MAX_BATCH_BYTES` of `column`, excluding its last value."""
    for batch in batches:
        if batch.num_rows:
            start_offsets = to_flat_bytes(batch[column])[1][:-1]
            split_indices = (
                np.flatnonzero(np.diff(start_offsets // MAX_BATCH_BYTES)) + 1
            )
            for start, end in pairwise([0, *split_indices.tolist(), batch.num_rows]):
                yield batch.slice(start, end - start)
