"""Tests for the CLI commands, invoked as a scheduler would run them. The delivered files are synthetic."""

import os
from itertools import count

import pytest

from shoreledger import cli
from shoreledger.jobs.event_upkeep import COMPACTED_EVENTS
from shoreledger.jobs.refresh import read_clean_dataset
from shoreledger.queries.statements import build_statement
from shoreledger.sources import schemas
from shoreledger.sources.tables import table_path
from shoreledger.streaming.facilities import CASE_STATUS
from tests.support.awkward import csv_bytes, zip_bytes
from tests.support.compare import assert_same_rows
from tests.support.tables import run_sql


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs a command in the test Spark session. Keyword arguments become CLI options."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args: str, **options) -> None:
        cli.main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )

    return run_command


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes a one-row delivery file, always for the same sample, and returns its directory."""
    deliveries_dir = tmp_path / "deliveries"
    deliveries_dir.mkdir()
    mtimes = count(1)

    def write_delivery(name: str, value_text: str, mtime: int | None = None):
        content = csv_bytes(
            [dict(water_body="LAGO", date_text="1-2-2020", value_text=value_text)]
        )
        mtime = mtime or next(mtimes)
        (deliveries_dir / name).write_bytes(
            zip_bytes(("a.csv", content)) if name.endswith(".zip") else content
        )
        os.utime(deliveries_dir / name, (mtime, mtime))
        return deliveries_dir

    return write_delivery


def test_sync_readings_uses_scope_and_rules_from_options(run, deliver, store, tmp_path):
    deliver("z.csv", "1,0")
    deliveries_dir = deliver("a.zip", "3,0")
    options = dict(form="deliveries", bay="LAGO", replicates="latest")
    run(
        "sync-readings",
        export=deliveries_dir,
        output=tmp_path / "runs",
        store=store.root,
        **options,
    )
    assert store.table(schemas.PUBLISHED_READINGS).read().select(
        "measured", "n_source_rows"
    ).collect() == [(3.0, 2)]


def test_cleaned_table_can_be_published_separately(run, deliver, store, tmp_path):
    run(
        "clean",
        "--one-line-records",
        export=deliver("a.csv", "1,5"),
        form="csv",
        output=tmp_path / "run",
    )
    run("publish", cleaned=tmp_path / "run", store=store.root, comparison="lago")
    assert store.table(schemas.PUBLISHED_READINGS).read().select(
        "water_body", "measured"
    ).collect() == [("LAGO", 1.5)]


def test_refresh_loads_each_file_once_as_files_are_added_and_deleted(
    run, deliver, store
):
    deliveries_dir = deliver("old.csv", "1,0")
    run("refresh", deliveries=deliver("z.csv", "2,0"), store=store.root)
    (deliveries_dir / "old.csv").unlink()
    run("refresh", deliveries=deliver("a.zip", "9,0"), store=store.root)
    assert read_clean_dataset(store).select("measured", "n_source_rows").collect() == [
        (4.0, 3)
    ]


def test_refresh_loads_each_file_once_when_mtimes_are_equal(run, deliver, store):
    deliveries_dir = deliver("b.csv", "1,0", mtime=7)
    run("refresh", deliveries=deliveries_dir, store=store.root)
    run("refresh", deliveries=deliver("a.csv", "2,0", mtime=7), store=store.root)
    (deliveries_dir / "a.csv").unlink()
    run("refresh", deliveries=deliver("c.csv", "9,0", mtime=7), store=store.root)
    assert read_clean_dataset(store).select("measured", "n_source_rows").collect() == [
        (4.0, 3)
    ]


def test_sync_facilities_logs_failure_when_pages_are_unreadable(
    spark, run, store, awkward_tables, tmp_path
):
    listings, pages = (
        table_path(awkward_tables, spec)
        for spec in (schemas.LISTING_PAGES, schemas.FACILITY_PAGES)
    )
    spark.read.parquet(pages).drop("html").write.parquet(str(tmp_path / "cut"))
    for name, expected_error in [
        ("cut", "lacks the columns html"),
        ("absent", "does not exist"),
    ]:
        with pytest.raises(Exception, match=expected_error):
            run(
                "sync-facilities",
                listing_pages=listings,
                facility_pages=tmp_path / name,
                output=tmp_path,
                store=store.root,
            )
    assert [
        entry.run_status for entry in store.table(schemas.SYNC_RUNS).read().collect()
    ] == ["failed", "failed"]


def test_weekly_command_sequence_preserves_key_integrity(
    spark, run, store, awkward_tables, tmp_path
):
    listings, pages, submissions = (
        table_path(awkward_tables, spec)
        for spec in (
            schemas.LISTING_PAGES,
            schemas.FACILITY_PAGES,
            schemas.REPORT_SUBMISSIONS,
        )
    )
    run("setup", store=store.root, load_from=awkward_tables)
    run(
        "sync-facilities",
        listing_pages=listings,
        facility_pages=pages,
        output=tmp_path / "runs",
        store=store.root,
    )
    run(
        "replay-snapshot",
        snapshot=next((tmp_path / "runs").iterdir()),
        store=store.root,
    )
    run("upsert-facilities", listing_pages=listings, store=store.root)
    run("append-events", facility_pages=pages, store=store.root)
    run("backfill-dates", store=store.root)
    run("delete-unseen", since="2026-01-01", store=store.root)
    run("compact-events", store=store.root)
    run("intake", submissions=submissions, store=store.root)
    run("setup", store=store.root)
    run(
        "query",
        "facility_compliance_summary",
        tables=store.root,
        save=tmp_path / "summary",
    )

    assert (
        spark.read.parquet(str(tmp_path / "summary")).count()
        == store.table(schemas.FACILITIES).read().count()
    )
    n_events = store.table(schemas.FACILITY_EVENTS).read().count()
    assert (
        store.table(COMPACTED_EVENTS).read().selectExpr("sum(n_copies)").first()[0]
        == n_events
    )


def test_stream_processes_available_files_in_micro_batches_and_stops(
    run, store, awkward_tables
):
    source_dir = table_path(awkward_tables, schemas.FACILITY_EVENTS)
    run("stream", "case-status", inbox=source_dir, store=store.root, max_files=2)
    assert store.table(CASE_STATUS).version() == 2
    assert_same_rows(
        store.table(CASE_STATUS).read(),
        run_sql(build_statement("stream_case_status"), awkward_tables),
    )
