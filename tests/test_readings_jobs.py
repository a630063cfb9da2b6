"""Tests for the output, failure handling and recovery of the lab result jobs."""

import csv
import gzip
import json
from pathlib import Path

import pytest

from shoreledger.jobs import readings_sync, refresh
from shoreledger.jobs.cleaning import ExportSource, clean_export, load_deliveries
from shoreledger.jobs.readings_sync import (
    publish_cleaned,
    sync_readings,
    write_request_bodies,
)
from shoreledger.jobs.run_log import logged_run, read_run_log
from shoreledger.jobs.store_setup import create_tables
from shoreledger.plans.readings import SAMPLE_KEY
from shoreledger.queries.exports import export_archive_unpack
from shoreledger.queries.publishing import publish_rows
from shoreledger.queries.statements import build_statement
from shoreledger.queries.syncs import sync_silent_breaks
from shoreledger.settings import PublishScope
from shoreledger.sources.deliveries import parse_chunks, select_valid_records
from shoreledger.sources.schemas import (
    EXPORT_FILES,
    PUBLISHED_READINGS,
    RAW_COLUMNS,
    RAW_READINGS,
    SYNC_RUNS,
    MissingColumnsError,
)
from shoreledger.sources.source_csv import CSV_ORDER, read_source_csv
from shoreledger.sources.store import Table
from shoreledger.sources.tables import read_table, table_path
from tests.by_hand.exports import (
    clean_with_deliveries,
    export_quarantine,
    export_rows_load,
)
from tests.support.awkward import csv_bytes
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import STOP_MESSAGE, failing_commits, stopped_at
from tests.support.plans import count_shuffled_rows
from tests.support.tables import load, run_sql


def read_csv_rows(report_dir: Path) -> list[dict]:
    """Read a report's CSV part files without Spark, as a downstream consumer would."""
    rows = []
    for part in sorted(report_dir.glob("*.csv")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def run_log(store) -> list[dict]:
    return collect_rows(store.table(SYNC_RUNS).read().orderBy("run_id"))


@pytest.fixture
def export(awkward_tables) -> ExportSource:
    return ExportSource(table_path(awkward_tables, RAW_READINGS))


def test_cleaning_csv_export_writes_table_and_all_reports(
    spark, awkward_tables, tmp_path
):
    (tmp_path / "export.csv").write_bytes(csv_bytes(load(awkward_tables, RAW_READINGS)))
    output = tmp_path / "output"
    result = clean_export(
        spark, ExportSource(str(tmp_path / "export.csv"), "csv"), str(output)
    )

    expected = run_sql(build_statement("readings_clean_national"), awkward_tables)
    assert_same_rows(result.clean, expected)
    written_keys = [
        [row[name] for name in SAMPLE_KEY]
        for row in read_csv_rows(output / "clean_csv")
    ]
    assert written_keys == sorted(
        [str(row[name]) for name in SAMPLE_KEY] for row in expected
    )

    queries_by_report = dict(
        name_variants="station_name_variants",
        coordinate_issues="coordinate_issues",
        water_bodies="water_body_census",
        value_parse_failures="value_parse_failures",
        unit_conflicts="unit_conflict_rows",
        unkeyed_readings="unkeyed_readings",
    )
    for report, query in queries_by_report.items():
        assert len(read_csv_rows(output / report)) == len(
            run_sql(build_statement(query), awkward_tables)
        ), report
    assert {*SAMPLE_KEY, *RAW_COLUMNS} <= read_csv_rows(output / "unit_conflicts")[
        0
    ].keys()
    counters = json.loads((output / "quality_counters.json").read_text())
    assert [counters] == run_sql(
        build_statement("readings_quality_counters"), awkward_tables
    )


@pytest.mark.parametrize("quoted_line_breaks", [True, False])
@pytest.mark.parametrize(
    ("separator", "encoding"), [(";", "latin-1"), (",", "utf-8"), (",", "utf-8-sig")]
)
def test_csv_dialect_is_detected_from_header(
    spark, tmp_path, separator, encoding, quoted_line_breaks
):
    record = dict(
        water_body=" DOLCÓN",
        station="007",
        place_name='Muelle "A"; sur',
        value_text="1,5",
        unit="NA",
    )
    (tmp_path / "export.csv").write_bytes(
        csv_bytes([record], separator=separator, encoding=encoding)
    )
    loaded_df = read_source_csv(spark, str(tmp_path), quoted_line_breaks)
    assert collect_rows(loaded_df.select(*record)) == [record | {"unit": None}]


def test_csv_split_across_tasks_preserves_row_order(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "5000"})
    codes = [f"ñ{i}" for i in range(500)]
    (tmp_path / "export.csv").write_bytes(
        csv_bytes([{"station": code} for code in codes], line_end="\r\n")
    )
    loaded = (
        read_source_csv(spark, str(tmp_path), quoted_line_breaks=False)
        .orderBy(*CSV_ORDER)
        .collect()
    )
    assert len({row.split_start for row in loaded}) > 5
    assert [row.station for row in loaded] == codes


def test_unpacked_archives_load_same_records_as_originals(
    spark, awkward_tables, tmp_path
):
    archive_ids = {
        row.file_id
        for row in export_archive_unpack(spark, awkward_tables, str(tmp_path)).collect()
    }
    records = select_valid_records(
        parse_chunks(spark.read.parquet(str(tmp_path / "unpacked")))
    )
    assert_same_rows(
        records,
        [
            row
            for row in export_rows_load(awkward_tables)
            if row["file_id"] in archive_ids
        ],
    )


def test_load_deliveries_writes_quarantine_report(spark, awkward_tables, tmp_path):
    load_deliveries(read_table(spark, awkward_tables, EXPORT_FILES), str(tmp_path))
    quarantined = sorted(
        (int(row["file_id"]), row["reason"])
        for row in read_csv_rows(tmp_path / "quarantine")
    )
    assert quarantined == sorted(
        (row["file_id"], row["reason"]) for row in export_quarantine(awkward_tables)
    )


def test_sync_with_missing_column_raises_and_logs_failure(store, tmp_path):
    (tmp_path / "export.csv").write_bytes(csv_bytes([{}], RAW_COLUMNS[:-1]))
    with pytest.raises(MissingColumnsError, match="CRITERIO"):
        sync_readings(
            ExportSource(str(tmp_path / "export.csv"), "csv"),
            str(tmp_path / "runs"),
            store,
        )
    (entry,) = run_log(store)
    assert (entry["run_status"], entry["rows_written"]) == ("failed", 0)
    assert "CRITERIO" in entry["error_text"]


def test_failed_sync_keeps_output_files_and_retries_are_idempotent(
    store, export, awkward_tables, tmp_path
):
    create_tables(store, [PUBLISHED_READINGS], awkward_tables)
    table = store.table(PUBLISHED_READINGS)
    runs_dir = tmp_path / "runs"

    with stopped_at(PUBLISHED_READINGS.name):
        sync_readings(export, str(runs_dir), store)
    assert_same_rows(table.read(), load(awkward_tables, PUBLISHED_READINGS))
    assert len(list(runs_dir.glob("*/clean_csv/_SUCCESS"))) == 1

    sync_readings(export, str(runs_dir), store)
    synced_rows = collect_rows(table.read())
    assert len({row["reading_id"] for row in synced_rows}) == len(synced_rows)
    assert len(synced_rows) == len(
        run_sql(build_statement("readings_monthly_sync"), awkward_tables)
    )

    sync_readings(export, str(runs_dir), store)
    assert_same_rows(table.read(), synced_rows)
    n_published = len(run_sql(build_statement("publish_rows"), awkward_tables))
    assert [
        (entry["run_status"], entry["rows_written"], entry["error_text"])
        for entry in run_log(store)
    ] == [
        ("failed", 0, f"OSError: {STOP_MESSAGE}"),
        ("success", n_published, None),
        ("success", n_published, None),
    ]


def test_sync_gzips_large_clean_csv_and_preserves_row_order(
    spark, store, export, monkeypatch, tmp_path
):
    clean_export(spark, export, str(tmp_path / "plain"))
    monkeypatch.setattr(readings_sync, "MAX_PLAIN_CSV_ROWS", 10)
    sync_readings(export, str(tmp_path / "runs"), store)
    decompressed_rows = []
    for part in sorted(tmp_path.glob("runs/*/clean_csv/*.csv.gz")):
        with gzip.open(part, "rt", encoding="utf-8", newline="") as csv_file:
            decompressed_rows += csv.DictReader(csv_file)
    assert len(decompressed_rows) > 10 and decompressed_rows == read_csv_rows(
        tmp_path / "plain" / "clean_csv"
    )


def test_sync_does_not_shuffle_out_of_scope_water_bodies(
    spark, store, export, configure, tmp_path
):
    column_exprs = dict(
        reading_id="id",
        station="string(id)",
        water_body="IF(id = 0, NULL, 'ELSEWHERE')",
    )
    columns = (
        f"{column_exprs.get(name, 'NULL')} AS {name}"
        for name in PUBLISHED_READINGS.columns
    )
    store.table(PUBLISHED_READINGS).create(spark.range(5_000).selectExpr(*columns))
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    synced_df = sync_readings(export, str(tmp_path / "runs"), store)
    assert synced_df.filter("outcome = 'kept'").count() == 5_000
    assert (
        count_shuffled_rows(synced_df, "reading_id")
        <= synced_df.filter("outcome = 'inserted'").count()
    )


def test_sync_writes_only_changed_rows(spark, store, export, awkward_tables, tmp_path):
    create_tables(store, [PUBLISHED_READINGS], awkward_tables)
    data_dir = Path(store.root) / PUBLISHED_READINGS.name / "data"

    def sync_and_get_written_water_bodies() -> set[str]:
        old_paths = set(data_dir.iterdir())
        sync_readings(export, str(tmp_path / "runs"), store)
        return {
            row.water_body
            for row in spark.read.parquet(
                *map(str, set(data_dir.iterdir()) - old_paths)
            ).collect()
        }

    assert sync_and_get_written_water_bodies() == {"BRUMALDE", "Mirquén", "veldora"}
    assert sync_and_get_written_water_bodies() == set()
    assert store.table(PUBLISHED_READINGS).unused_folders() == []


def test_row_counts_above_int32_are_logged_and_checked_without_overflow(spark, store):
    counts = [20_000_000_000] * 5 + [5_000_000_000]
    for n_rows in counts:
        with logged_run(store, "readings:test") as run:
            run.rows_written = n_rows
    assert [
        entry.rows_written
        for entry in read_run_log(spark, store.root).sort("run_id").collect()
    ] == counts
    assert {entry["rows_written"] for entry in run_log(store)} == {None}
    assert sync_silent_breaks(spark, store.root).select(
        "run_id", "symptom"
    ).collect() == [(6, "shrunk")]


def test_incomplete_cleaning_output_is_not_published(store, tmp_path):
    (tmp_path / "clean").mkdir()
    with pytest.raises(FileNotFoundError):
        publish_cleaned(str(tmp_path), store)
    assert [entry["run_status"] for entry in run_log(store)] == ["failed"]


def test_sync_with_empty_scope_commits_only_run_log(store, export, tmp_path):
    sync_readings(export, str(tmp_path / "runs"), store, PublishScope(("NOWHERE",), ()))
    assert store.table(PUBLISHED_READINGS).version() == 0
    assert [
        (entry["run_status"], entry["rows_written"]) for entry in run_log(store)
    ] == [("success", 0)]


def test_run_log_write_failure_does_not_mask_job_outcome(store):
    with failing_commits(SYNC_RUNS.name):
        with logged_run(store, "readings:test"):
            pass
        with pytest.raises(KeyError), logged_run(store, "readings:test"):
            raise KeyError("the job's own error")
    assert run_log(store) == []


def test_concurrent_runs_are_both_logged(store, monkeypatch):
    original_commit = Table._commit

    def commit_after_concurrent_run(table, *args, **kwargs):
        monkeypatch.setattr(Table, "_commit", original_commit)
        with logged_run(store, "facilities:quick"):
            pass
        original_commit(table, *args, **kwargs)

    monkeypatch.setattr(Table, "_commit", commit_after_concurrent_run)
    with logged_run(store, "readings:slow"):
        pass
    assert {entry["run_id"]: entry["sync_source"] for entry in run_log(store)} == {
        1: "facilities:quick",
        2: "readings:slow",
    }


def test_request_bodies_contain_every_row_once_in_key_order(
    spark, awkward_tables, tmp_path
):
    write_request_bodies(
        publish_rows(spark, awkward_tables), str(tmp_path / "requests"), batch_rows=40
    )
    parts = sorted((tmp_path / "requests").glob("part-*"))
    bodies = [
        json.loads(line)
        for part in parts
        for line in part.read_text(encoding="utf-8").splitlines()
    ]
    records = [record for body in bodies for record in body]

    assert {len(body) for body in bodies[:-1]} == {40}
    assert records == sorted(
        records, key=lambda record: [record[name] for name in SAMPLE_KEY]
    )
    expected = run_sql(build_statement("publish_rows"), awkward_tables)
    assert_same_rows(
        records,
        [row | {"sample_date": row["sample_date"].isoformat()} for row in expected],
    )


def test_incremental_refresh_matches_full_rebuild_after_failures_and_retries(
    spark, store, awkward_tables
):
    files = read_table(spark, awkward_tables, EXPORT_FILES)
    refresh.initialize_clean_dataset(
        read_table(spark, awkward_tables, RAW_READINGS), store
    )
    refresh.refresh_clean_dataset(files.filter("file_id BETWEEN 0 AND 6"), store)
    with stopped_at(refresh.COORDINATE_COUNTS.name):
        refresh.refresh_clean_dataset(files.filter("file_id < 26"), store)
    with stopped_at(refresh.CLEAN_READINGS.name):
        refresh.refresh_clean_dataset(files, store)

    assert not refresh.refresh_clean_dataset(files, store).isEmpty()
    assert refresh.refresh_clean_dataset(files, store).isEmpty()
    assert_same_rows(
        refresh.read_clean_dataset(store), clean_with_deliveries(awkward_tables)
    )
    assert_same_rows(
        refresh.read_quarantine(store).drop("detail"), export_quarantine(awkward_tables)
    )
