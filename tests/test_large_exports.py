"""Tests that splitting an export across tasks preserves record order. The malformed files are synthetic."""

import tracemalloc
from random import Random

import pytest

from shoreledger.sources import archives
from shoreledger.sources.archives import read_csv_chunks
from shoreledger.sources.deliveries import (
    parse_chunks,
    select_quarantined_rows,
    select_valid_records,
)
from shoreledger.sources.schemas import EXPORT_FILES, RAW_COLUMNS
from shoreledger.sources.source_csv import CSV_ORDER, read_source_csv
from shoreledger.sources.tables import read_table
from tests.by_hand.exports import export_quarantine, export_rows_load
from tests.support.awkward import csv_bytes, zip_bytes
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    ("separator", "encoding", "line_end"),
    [(";", "latin-1", "\r\n"), (",", "utf-8-sig", "\n")],
)
def test_multiline_csv_is_split_across_tasks(
    spark, configure, tmp_path, separator, encoding, line_end
):
    rng = Random(4)
    names = [
        "ñ"
        + "".join(
            rng.choices(["x", ";", ",", '"', "\n", "\r\n", "\n\n"], k=rng.randrange(9))
        )
        for _ in range(600)
    ]
    names[300] = "a field over several splits\n" * 300
    (tmp_path / "export.csv").write_bytes(
        csv_bytes(
            [{"place_name": name} for name in names],
            separator=separator,
            encoding=encoding,
            line_end=line_end,
        )
        + line_end.encode()
    )
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    loaded = read_source_csv(spark, str(tmp_path)).orderBy(*CSV_ORDER).collect()
    assert [row.place_name for row in loaded] == names
    assert len({row.split_start for row in loaded}) > 5


def test_mismatched_headers_across_files_are_rejected(spark, tmp_path):
    for name, columns in [("a.csv", RAW_COLUMNS), ("b.csv", RAW_COLUMNS[::-1])]:
        (tmp_path / name).write_bytes(
            csv_bytes([{"place_name": "two\nlines"}], columns)
        )
    with pytest.raises(Exception, match="header differs"):
        read_source_csv(spark, str(tmp_path)).collect()


def test_small_chunk_size_does_not_change_loaded_deliveries(
    spark, many_tasks, awkward_tables
):
    chunks = read_csv_chunks(
        read_table(spark, awkward_tables, EXPORT_FILES), chunk_bytes=7
    )
    assert chunks.groupBy("file_id").count().filter("count > 10").count() >= 10
    assert_same_rows(
        select_valid_records(parse_chunks(chunks)), export_rows_load(awkward_tables)
    )
    assert_same_rows(
        select_quarantined_rows(parse_chunks(chunks)).drop("detail"),
        export_quarantine(awkward_tables),
    )


def test_archive_member_is_streamed_with_bounded_memory():
    archive_bytes = zip_bytes(
        ("large.csv", b"header\n" + (b"x" * 199 + b"\n") * 400_000)
    )
    tracemalloc.start()
    metadata, body = archives._opened(archive_bytes, is_archive=True)
    sizes = [
        (record_offset, len(chunk))
        for record_offset, chunk in archives._split_into_chunks(body, b";", 1 << 20)
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert metadata["n_bytes"] == 80_000_007 and peak_bytes < 20_000_000
    assert (
        sizes[-1][0] * 200 + sizes[-1][1]
        == sum(size for _, size in sizes)
        == 80_000_000
    )


def test_unterminated_record_is_split_into_bounded_chunks_without_data_loss(
    monkeypatch,
):
    monkeypatch.setattr(archives, "MAX_RECORD_BYTES", 100)
    content = b'a\nb\n"never closed' + b";x\n" * 1000
    chunks = list(
        archives._split_into_chunks(
            archives._opened(b"header\n" + content, is_archive=False)[1], b";", 10
        )
    )
    assert chunks[0] == (0, b"a\nb\n") and {
        record_offset for record_offset, _ in chunks[1:]
    } == {None}
    assert (
        b"".join(chunk for _, chunk in chunks) == content
        and max(len(chunk) for _, chunk in chunks) < 400
    )
