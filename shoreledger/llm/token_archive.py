"""A compressed archive of token ids in document order, written and read in parallel by the executors.

An archive is a directory with two entries:

* `blocks`: Parquet files with one row per block of consecutive documents, holding their ids, lengths and tokens
  encoded with `rans`. Blocks are independent of each other, and Spark's writer makes task retries safe.
* `manifest.json`: the frequency table shared by all blocks and each partition's start offset in the token stream.
  It is written last, so its presence marks the archive as complete.
"""

import json
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoreledger.llm import rans
from shoreledger.llm.documents import text_or_empty
from shoreledger.llm.pieces import PieceEncoder
from shoreledger.llm.tasks import (
    from_flat_bytes,
    to_flat_bytes,
    cache_per_worker,
    split_batches,
)
from shoreledger.sources.files import Folder
from shoreledger.sources.workspace import staged

# Target number of token ids per block. A block ends with the first document that brings it to this size.
BLOCK_IDS = 1 << 21

# Tokenization dominates this job's runtime and little else needs memory, so workers use a larger piece cache than usual.
_PIECE_CACHE_SIZE = 1_000_000

_MANIFEST_FILE = "manifest.json"
_FORMAT = {
    "coder": "rans",
    "scale_bits": rans.SCALE_BITS,
    "lanes": rans.LANES,
    "steps": rans.STEPS,
}

# `part` is the range partition written by one task, and `offset` is the block's token offset within that partition.
_BLOCK_SCHEMA = (
    "part int, offset long, n_ids long, first_doc_id long, last_doc_id long, "
    "doc_ids array<long>, lengths array<long>, checkpoints binary, words binary"
)

# Each row holds megabytes of already compressed data. Small row groups let many tasks read a large file in parallel.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_archive(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each text without truncation, append `end_id`, and write a new archive in ascending `doc_id` order.

    A null text yields only `end_id`. Null document ids sort first. Rows with a duplicate `doc_id` are all written,
    ordered by their token bytes. Empty input produces an archive with no blocks.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    token_dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
    tokenized = staged(_tokenize_documents(docs, tokenizer_json, end_id, token_dtype))
    frequencies = rans.normalize_frequencies(
        _count_token_ids(tokenized, vocab_size, token_dtype)
    )
    get_codec = cache_per_worker(spark, rans.RansCodec, frequencies)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_offset = 0
        for block in _blocks(batches, block_ids * token_dtype.itemsize):
            data, byte_offsets = to_flat_bytes(block["ids"])
            token_ids, doc_ids = data.view(token_dtype), block["doc_id"]
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "offset": [block_offset],
                    "n_ids": [len(token_ids)],
                    "first_doc_id": pa.array([pc.min(doc_ids)], pa.int64()),
                    "last_doc_id": pa.array([pc.max(doc_ids)], pa.int64()),
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "lengths": [np.diff(byte_offsets) // token_dtype.itemsize],
                    **{
                        name: [value]
                        for name, value in get_codec()
                        .encode(token_ids)
                        ._asdict()
                        .items()
                    },
                }
            )
            block_offset += len(token_ids)

    sorted_docs = tokenized.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "ids"
    )
    sorted_docs.mapInArrow(encode_blocks, _BLOCK_SCHEMA).write.options(
        **_BLOCK_FILE_OPTIONS
    ).parquet(folder / "blocks")

    part_sizes = dict(
        _read_blocks(spark, folder).groupBy("part").sum("n_ids").collect()
    )
    part_starts = list(
        accumulate(
            (part_sizes.get(part, 0) for part in range(max(part_sizes, default=0))),
            initial=0,
        )
    )
    manifest = {
        "format": _FORMAT,
        "end_id": end_id,
        "part_starts": part_starts,
        "frequencies": frequencies.tolist(),
    }
    folder.create_text(_MANIFEST_FILE, json.dumps(manifest))


def read_archive(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per document: `doc_id`, `start`, `n_tokens`, and `ids` packed as little-endian uint32.

    `start` is the document's global token offset. `between` selects an inclusive range of document ids; only the
    matching blocks are read and only the matching segments decoded. Corrupt data fails the job.
    """
    folder = Folder(spark, path)
    manifest = json.loads(folder.read_text(_MANIFEST_FILE))
    if manifest["format"] != _FORMAT:
        raise ValueError(f"{path} has the format {manifest['format']}, not {_FORMAT}")
    get_codec = cache_per_worker(
        spark, rans.RansCodec, np.array(manifest["frequencies"])
    )
    part_starts = manifest["part_starts"]

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "words"):
            for row in batch.to_pylist():
                doc_ids = row["doc_ids"]
                if doc_indices := [
                    index
                    for index, doc_id in enumerate(doc_ids)
                    if _is_between(doc_id, between)
                ]:
                    offsets = np.cumsum([0, *row["lengths"]])[
                        doc_indices[0] : doc_indices[-1] + 2
                    ]
                    token_ids = get_codec().decode(
                        rans.EncodedBlock(row["checkpoints"], row["words"]),
                        offsets[0],
                        offsets[-1],
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(
                                doc_ids[doc_indices[0] : doc_indices[-1] + 1],
                                pa.int64(),
                            ),
                            "start": part_starts[row["part"]]
                            + row["offset"]
                            + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": from_flat_bytes(
                                token_ids, offsets - offsets[0]
                            ).cast(pa.binary()),
                        }
                    )

    blocks = _read_blocks(spark, folder)
    if between:
        blocks = blocks.filter(
            (F.col("last_doc_id") >= between[0]) & (F.col("first_doc_id") <= between[1])
        )
    return blocks.mapInArrow(
        decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_blocks(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(folder / "blocks")


def _is_between(doc_id: int | None, between: tuple[int, int] | None) -> bool:
    return between is None or (
        doc_id is not None and between[0] <= doc_id <= between[1]
    )


def _build_piece_encoder(tokenizer_json: str) -> PieceEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model
    return PieceEncoder(
        json.loads(tokenizer_json),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        lambda word: [token.id for token in model.tokenize(word)],
        _PIECE_CACHE_SIZE,
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, token_dtype: np.dtype
) -> DataFrame:
    """Return `doc_id` and the token `ids` packed as binary, which Spark transfers much faster than an array column."""
    get_encoder = cache_per_worker(
        docs.sparkSession, _build_piece_encoder, tokenizer_json
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            token_ids, offsets = get_encoder().encode(batch["text"])
            terminated_ids = from_flat_bytes(
                np.insert(token_ids.astype(token_dtype), offsets[1:], end_id),
                offsets + np.arange(len(offsets)),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": terminated_ids.cast(pa.binary())}
            )

    return docs.select(F.col("doc_id").cast("long"), text_or_empty()).mapInArrow(
        tokenize_batches, "doc_id long, ids binary"
    )


def _count_token_ids(
    tokenized: DataFrame, vocab_size: int, token_dtype: np.dtype
) -> np.ndarray:
    """Count each token id across all documents. Every task emits one partial count per id it encountered."""

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                to_flat_bytes(batch["ids"])[0].view(token_dtype), minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = dict(
        tokenized.select("ids")
        .mapInArrow(count_partition_tokens, "id long, n long")
        .groupBy("id")
        .sum("n")
        .collect()
    )
    return np.array([totals.get(token_id, 0) for token_id in range(vocab_size)])


def _blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that every batch but the last ends with the document that brings its `ids` to `block_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        while batch.num_rows:
            byte_offsets = to_flat_bytes(batch["ids"])[1]
            n_rows = min(
                batch.num_rows,
                int(np.searchsorted(byte_offsets, block_bytes - buffered_bytes)),
            )
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            buffered_bytes = buffered_bytes + byte_offsets[n_rows]
            if buffered_bytes >= block_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
