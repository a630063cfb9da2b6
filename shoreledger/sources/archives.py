"""Read delivered CSV files, plain or zipped, and split them into chunks that can be parsed in parallel.

Spark has no ZIP reader, so tasks use `zipfile`. Archive members are always streamed, so they can be of any size.
"""

import hashlib
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shoreledger.sources.schemas import SOURCE_HEADERS
from shoreledger.sources.source_csv import COMMA_UTF8, SEMICOLON_LATIN1

IS_ARCHIVE = r"file_name RLIKE '(?i)\\.zip\\z'"

CHUNK_BYTES = 4 << 20

# A column value cannot hold much more than this, and an unclosed quote can turn the rest of a file into one record.
MAX_RECORD_BYTES = 256 << 20

_CONTENTS = {
    "file_id": pa.int64(),
    "archive_verdict": pa.string(),
    "csv_names": pa.list_(pa.string()),
    "n_bytes": pa.int64(),
    "digest": pa.string(),
    "first_line": pa.binary(),
}
_CHUNKS = {
    **_CONTENTS,
    "chunk_no": pa.int32(),
    "n_records_before": pa.int64(),
    "chunk": pa.binary(),
}

# Exceptions `zipfile` raises for archives that are corrupt, encrypted or use an unsupported compression method.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_csv_metadata(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its CSV's `n_bytes`, SHA-256 `digest` and `first_line`, or nulls if it has no CSV.

    For archives, `csv_names` lists the CSV members in archive order and the first one is used. `archive_verdict` is
    'ok', 'several_csv', 'no_csv' or 'unreadable'; a bad archive never fails the job.
    """
    return _map_files(
        files_df,
        lambda content, is_archive: [_opened(content, is_archive)[0]],
        _CONTENTS,
    )


def read_csv_chunks(files_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return one row per `chunk` of the bytes after the header line, with the `read_csv_metadata` columns.

    Every file has a chunk 0. Chunks align with record boundaries until a record exceeds `MAX_RECORD_BYTES`; from then
    on they may split records, and `n_records_before` is null.
    """

    def generate_chunk_rows(content: bytes, is_archive: bool) -> Iterator[dict]:
        metadata, body = _opened(content, is_archive)
        for chunk_no, (record_offset, chunk) in enumerate(
            _split_into_chunks(
                body, _detect_separator(metadata.get("first_line", b"")), chunk_bytes
            )
        ):
            yield {
                **metadata,
                "chunk_no": chunk_no,
                "n_records_before": record_offset,
                "chunk": chunk,
            }

    return _map_files(files_df, generate_chunk_rows, _CHUNKS)


def summarize_archives(chunks_df: DataFrame) -> DataFrame:
    """Return each archive's status, CSV count and selected member from the output of `read_csv_chunks`."""
    return chunks_df.where("chunk_no = 0").selectExpr(
        "file_id",
        "archive_verdict AS verdict",
        "array_size(csv_names) AS n_csv",
        "get(csv_names, 0) AS member_name",
        "n_bytes",
        "digest",
    )


def _map_files(
    files_df: DataFrame,
    extract_rows: Callable[[bytes, bool], Iterator[dict]],
    columns: dict,
) -> DataFrame:
    schema = pa.schema(columns)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for batch in batches:
            for file_id, content, is_archive in zip(*batch.columns):
                for row in extract_rows(content.as_py() or b"", is_archive.as_py()):
                    rows.append({"file_id": file_id.as_py(), **row})
                    n_bytes += (
                        len(row.get("first_line", b""))
                        + len(row.get("chunk", b""))
                        + 100
                    )
                    if n_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files_df.selectExpr(
        "file_id", "file_bytes", f"{IS_ARCHIVE} AS is_archive"
    ).mapInArrow(process_batches, from_arrow_schema(schema))


def _opened(content: bytes, is_archive: bool) -> tuple[dict, BinaryIO]:
    """Return a file's metadata and a stream of its CSV, positioned after the header line.

    Computing the metadata reads the whole CSV, so corruption is detected before any rows are emitted.
    """
    if not is_archive:
        return _inspect_csv(partial(io.BytesIO, content))
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [
            member
            for member in archive.infolist()
            if member.filename.lower().endswith(".csv")
        ]
        metadata, body = (
            _inspect_csv(partial(archive.open, members[0]))
            if members
            else ({}, io.BytesIO())
        )
    except _DAMAGE:
        return {"archive_verdict": "unreadable"}, io.BytesIO()
    status = {0: "no_csv", 1: "ok"}.get(len(members), "several_csv")
    return {
        **metadata,
        "archive_verdict": status,
        "csv_names": [member.filename for member in members],
    }, body


def _inspect_csv(open_csv: Callable[[], BinaryIO]) -> tuple[dict, BinaryIO]:
    digest, n_bytes = hashlib.sha256(), 0
    for block in iter(partial(open_csv().read, CHUNK_BYTES), b""):
        digest.update(block)
        n_bytes += len(block)
    body = open_csv()
    return {
        "n_bytes": n_bytes,
        "digest": digest.hexdigest(),
        "first_line": body.readline(MAX_RECORD_BYTES),
    }, body


def _detect_separator(header: bytes) -> bytes:
    """Infer a valid file's separator from its encoding. Accented headers match only one of the two encodings."""
    is_latin1 = all(
        name.encode(SEMICOLON_LATIN1.encoding) in header
        for name in SOURCE_HEADERS.values()
    )
    return (SEMICOLON_LATIN1 if is_latin1 else COMMA_UTF8).separator.encode()


def _split_into_chunks(
    body: BinaryIO, separator: bytes, chunk_bytes: int
) -> Iterator[tuple[int | None, bytes]]:
    """Yield at least one (record offset, chunk) pair. Blank lines do not count as records."""
    quoted_field_pattern = re.compile(rb'"(?<![^%b\n]")[^"]*(?:""[^"]*)*"?' % separator)
    buffer, record_offset = body.read(chunk_bytes), 0
    # Grow the read size with the buffer so that finding the end of a very long record takes linear time.
    while block := body.read(max(chunk_bytes, len(buffer) - chunk_bytes)):
        if record_offset is None:
            yield None, buffer
            buffer = b""
        else:
            *lines, remainder = quoted_field_pattern.sub(
                lambda match: b"_" * len(match[0]), buffer
            ).split(b"\n")
            end = len(buffer) - len(remainder)
            if lines:
                yield record_offset, buffer[:end]
            record_offset += len(lines) - lines.count(b"") - lines.count(b"\r")
            buffer = buffer[end:]
            record_offset = (
                record_offset if len(remainder) <= MAX_RECORD_BYTES else None
            )
        buffer += block
    yield record_offset, buffer
