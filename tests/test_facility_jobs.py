"""Tests for the output, failure handling and recovery of the facility and event jobs."""

import json
from pathlib import Path

import pytest

from shoreledger.jobs import event_upkeep
from shoreledger.jobs.facilities_sync import (
    replay_snapshot,
    sync_facilities,
    upsert_facilities,
)
from shoreledger.jobs.store_setup import create_tables
from shoreledger.plans import listings
from shoreledger.settings import FacilityScope
from shoreledger.sources.schemas import (
    FACILITIES,
    FACILITY_EVENTS,
    FACILITY_PAGES,
    LISTING_PAGES,
    SYNC_RUNS,
)
from shoreledger.sources.snapshots import read_snapshot, read_snapshot_header
from shoreledger.sources.tables import table_path
from tests.by_hand import facilities as by_hand
from tests.by_hand.common import select_columns
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import stopped_at
from tests.support.tables import load, utc


@pytest.fixture
def store(store, awkward_tables):
    create_tables(store, [FACILITIES, FACILITY_EVENTS], awkward_tables)
    return store


@pytest.fixture
def saved_pages(awkward_tables) -> list[str]:
    return [
        table_path(awkward_tables, spec) for spec in (LISTING_PAGES, FACILITY_PAGES)
    ]


def appended_events(store, tables_dir: str) -> list[dict]:
    """Return the events appended since the store was seeded, asserting that the seed events are unchanged."""
    seed_events = load(tables_dir, FACILITY_EVENTS)
    stored_events = collect_rows(
        store.table(FACILITY_EVENTS).read().orderBy("event_id")
    )
    assert len({event["event_id"] for event in stored_events}) == len(stored_events)
    assert_same_rows(stored_events[: len(seed_events)], seed_events)
    return stored_events[len(seed_events) :]


def count_orphans(store) -> int:
    events = store.table(FACILITY_EVENTS).read().dropna(subset="facility_id")
    return events.join(
        store.table(FACILITIES).read(), "facility_id", "left_anti"
    ).count()


def get_single_snapshot_path(output_dir: Path) -> str:
    (snapshot_dir,) = output_dir.iterdir()
    return str(snapshot_dir)


def test_sync_stores_raw_page_rows_and_logs_row_count(
    spark, store, saved_pages, awkward_tables, tmp_path
):
    sync_facilities(*saved_pages, str(tmp_path / "runs"), store)

    events = appended_events(store, awkward_tables)
    page_rows = [
        (row["facility_id"], row["cells"])
        for row in by_hand.facility_event_rows(awkward_tables)
    ]
    assert events and all(
        (event["facility_id"], json.loads(event["raw_json"])) in page_rows
        for event in events
    )
    assert {event["event_date"] for event in events} == {None}

    (entry,) = collect_rows(store.table(SYNC_RUNS).read())
    n_facilities = len(by_hand.facility_snapshot(awkward_tables))
    assert (entry["run_status"], entry["rows_written"]) == (
        "success",
        n_facilities + len(events),
    )
    header = read_snapshot_header(spark, get_single_snapshot_path(tmp_path / "runs"))
    assert header["scope"]["communes"] == list(FacilityScope.communes)
    assert header["generated_at"]
    assert {
        row.source_label
        for row in read_snapshot(
            spark, get_single_snapshot_path(tmp_path / "runs")
        ).collect()
    } == {"registro"}


def test_sync_without_targets_writes_only_snapshot_and_run_log(
    spark, store, saved_pages, tmp_path
):
    sync_facilities(
        *saved_pages,
        str(tmp_path / "runs"),
        store,
        FacilityScope(targets=(), excludes="ports")
    )
    replay_snapshot(get_single_snapshot_path(tmp_path / "runs"), store)
    assert [store.table(spec).version() for spec in (FACILITIES, FACILITY_EVENTS)] == [
        1,
        1,
    ]
    assert store.table(SYNC_RUNS).read().select(
        "run_status", "rows_written"
    ).collect() == [("success", 0)]
    assert (
        read_snapshot_header(spark, get_single_snapshot_path(tmp_path / "runs"))[
            "scope"
        ]["excludes"]
        == "ports"
    )


@pytest.mark.parametrize("failing_table", [FACILITIES.name, FACILITY_EVENTS.name])
def test_snapshot_replay_recovers_from_failed_write(
    store, saved_pages, awkward_tables, tmp_path, failing_table
):
    with stopped_at(failing_table):
        sync_facilities(*saved_pages, str(tmp_path / "runs"), store)
    assert store.table(SYNC_RUNS).read().first().run_status == "failed"
    assert appended_events(store, awkward_tables) == []

    replay_snapshot(get_single_snapshot_path(tmp_path / "runs"), store)
    columns = ("facility_id", "section_label", "case_ref", "case_status", "scraped_at")
    assert_same_rows(
        [
            select_columns(event, *columns)
            for event in appended_events(store, awkward_tables)
        ],
        [
            select_columns(event, *columns)
            for event in by_hand.facility_snapshot_replay(awkward_tables)
        ],
    )
    assert count_orphans(store) == 0


def test_incomplete_snapshot_is_rejected(spark, tmp_path):
    (tmp_path / "facilities").mkdir()
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, str(tmp_path))


def test_national_upsert_is_idempotent(store, saved_pages):
    listings_df = listings.get_latest_listings(
        listings.listing_rows(store.spark.read.parquet(saved_pages[0]))
    )
    first, second = (
        upsert_facilities(listings_df, store).drop("outcome") for _ in range(2)
    )
    assert_same_rows(second, first)
    assert store.spark.read.parquet(
        *set(store.table(FACILITIES).read().inputFiles()) - set(first.inputFiles())
    ).isEmpty()


def test_append_new_events_is_idempotent(store, saved_pages, awkward_tables):
    pages = store.spark.read.parquet(saved_pages[1])
    n_new = event_upkeep.append_new_events(pages, store).count()
    version = store.table(FACILITY_EVENTS).version()
    assert event_upkeep.append_new_events(pages, store).isEmpty()
    assert store.table(FACILITY_EVENTS).version() == version
    assert len(appended_events(store, awkward_tables)) == n_new > 0


@pytest.mark.parametrize("failing_table", [FACILITIES.name, FACILITY_EVENTS.name])
def test_failed_cascade_delete_leaves_no_orphans_and_completes_on_retry(
    store, awkward_tables, failing_table
):
    cutoff = utc(2026, 1, 1)
    with stopped_at(failing_table):
        event_upkeep.delete_stale_facilities(store, cutoff)
    assert count_orphans(store) == 0

    for _ in range(2):
        event_upkeep.delete_stale_facilities(store, cutoff)
    outcomes = by_hand.facility_cascade_delete(awkward_tables)
    remaining = [
        select_columns(row, "facility_id") for row in outcomes if not row["is_deleted"]
    ]
    assert_same_rows(store.table(FACILITIES).read().select("facility_id"), remaining)
    assert (count_orphans(store), store.table(FACILITIES).version()) == (0, 2)


def test_date_backfill_updates_only_dates_and_is_idempotent(store):
    table = store.table(FACILITY_EVENTS)
    original_df = table.read()
    event_upkeep.backfill_event_dates(store)
    backfilled_df = table.read()
    assert_same_rows(backfilled_df.drop("event_date"), original_df.drop("event_date"))
    assert (
        event_upkeep.backfill_event_dates(store)
        .filter("date_state = 'parsed'")
        .isEmpty()
    )
    assert_same_rows(table.read(), backfilled_df)


def test_compaction_keeps_raw_json_of_first_occurrence(store, awkward_tables):
    raw_json_by_id = {
        event["event_id"]: event["raw_json"]
        for event in load(awkward_tables, FACILITY_EVENTS)
    }
    compacted = collect_rows(event_upkeep.compact_events(store))
    assert all(
        event["raw_json"] == raw_json_by_id[event["event_id"]] for event in compacted
    )
    assert sum(event["n_copies"] for event in compacted) == len(raw_json_by_id)
