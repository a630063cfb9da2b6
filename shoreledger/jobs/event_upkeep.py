"""Append and maintenance jobs for the facility events table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreledger.operators.joins import skew_join
from shoreledger.plans import events, pages
from shoreledger.sources.schemas import FACILITIES, FACILITY_EVENTS, TableSpec
from shoreledger.sources.store import Store
from shoreledger.sources.workspace import checkpoint_eagerly

COMPACTED_EVENTS = TableSpec(
    "compacted_events",
    dict(
        event_id="bigint",
        facility_id="string",
        section_label="string",
        case_ref="string",
        case_status="string",
        event_date="date",
        raw_json="string",
        first_seen="timestamp",
        last_seen="timestamp",
        n_copies="bigint",
    ),
    key=FACILITY_EVENTS.key,
)


def append_events(rows: DataFrame, store: Store) -> DataFrame:
    """Append events with generated ids and the full source row as JSON. Skip the write if the input is empty."""
    event_rows = rows.selectExpr(
        "*", "bigint(NULL) AS event_id", "to_json(cells) AS raw_json"
    ).drop("cells")
    return (
        event_rows
        if rows.isEmpty()
        else store.table(FACILITY_EVENTS).insert(event_rows)
    )


def append_new_events(detail_pages: DataFrame, store: Store) -> DataFrame:
    """Extract events from the pages of stored facilities, then append and return the new ones, deduplicated."""
    stored_urls = store.table(FACILITIES).read().selectExpr("facility_id AS url")
    incoming = pages.extract_events(
        skew_join(detail_pages, stored_urls, ["url"], "left_semi")
    )
    return append_events(
        checkpoint_eagerly(
            events.find_new_events(incoming, store.table(FACILITY_EVENTS).read())
        ),
        store,
    )


def compact_events(store: Store) -> DataFrame:
    """Write and return a deduplicated copy of the event table.

    The full event log is retained because only it shows when a case reverted to an earlier status.
    """
    return store.table(COMPACTED_EVENTS).rewrite(
        lambda _: events.deduplicate_events(store.table(FACILITY_EVENTS).read())
    )


def backfill_event_dates(store: Store) -> DataFrame:
    """Backfill missing dates where the raw row is unambiguous, and return the table with the backfill results."""
    return store.table(FACILITY_EVENTS).rewrite(events.with_dates_filled)


def delete_stale_facilities(store: Store, cutoff: datetime) -> None:
    """Delete facilities last scraped before `cutoff`, cascading to their events. Never-scraped facilities are kept.

    Events are deleted first, so a failure between the two commits leaves no orphans and a rerun completes the delete.
    """
    facilities = store.table(FACILITIES)
    is_stale = F.coalesce(F.col("last_scraped_at") < cutoff, F.lit(False))
    stale_ids = facilities.read().filter(is_stale).select("facility_id")
    if stale_ids.isEmpty():
        return
    store.table(FACILITY_EVENTS).rewrite(
        lambda stored: skew_join(stored, stale_ids, ["facility_id"], "left_anti")
    )
    facilities.rewrite(lambda stored: stored.filter(~is_stale))
