"""Weekly sync of monitored facilities, plus snapshot replay and facility upserts."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreledger.jobs.event_upkeep import append_events
from shoreledger.jobs.run_log import logged_run
from shoreledger.operators.joins import bloom_filter_join
from shoreledger.operators.upsert import prepare_upsert, with_upsert_outcome
from shoreledger.plans import listings, pages
from shoreledger.settings import REGISTER_LABEL, FacilityScope
from shoreledger.sources.files import Folder
from shoreledger.sources.schemas import FACILITIES, FACILITY_PAGES, LISTING_PAGES
from shoreledger.sources.snapshots import read_snapshot, write_snapshot
from shoreledger.sources.store import Store
from shoreledger.sources.tables import read_parquet
from shoreledger.sources.workspace import staged


@dataclass(frozen=True)
class FacilitySyncResult:
    """The facility rows written by a job, each with its `outcome`, and the events it appended."""

    facilities: DataFrame
    events: DataFrame


def sync_facilities(
    listing_pages_path: str,
    detail_pages_path: str,
    output: str,
    store: Store,
    scope: FacilityScope = FacilityScope(),
    source: str = "facilities:targets",
    source_label: str = REGISTER_LABEL,
) -> FacilitySyncResult:
    """Run one sync: snapshot the facilities in scope, upsert them, append all their events, and log the run.

    The two page tables are passed as paths so that read failures are also recorded in the run log. The snapshot is
    written to a folder under `output` named after the run's start time. The store is loaded from that snapshot rather
    than from the pages, so every sync verifies that it is replayable. Facilities are committed before their events,
    tables with no incoming rows are not written, and manually entered coordinates are never modified.
    """
    spark = store.spark
    with logged_run(store, source) as run:
        listing_rows = listings.listing_rows(
            read_parquet(spark, listing_pages_path, LISTING_PAGES)
        )
        detail_pages = read_parquet(spark, detail_pages_path, FACILITY_PAGES)
        targets = staged(listings.select_target_facilities(listing_rows, scope))
        path = Folder(spark, output) / run.folder_name
        snapshot = take_snapshot(
            targets, detail_pages, path, scope, run.started_at, source_label
        )

        fetched = targets.join(
            snapshot.selectExpr("detail_url", "retrieved_at AS fetched_at"),
            "detail_url",
        )
        facilities = upsert_facilities(fetched, store)
        run.rows_written += facilities.filter("outcome <> 'kept'").count()
        events = append_events(_extract_events(snapshot), store)
        run.rows_written += events.count()
        return FacilitySyncResult(facilities, events)


def take_snapshot(
    targets: DataFrame,
    detail_pages: DataFrame,
    path: str,
    scope: FacilityScope,
    generated_at: datetime,
    source_label: str = REGISTER_LABEL,
) -> DataFrame:
    """Snapshot the latest page of each target facility, and return the documents read back from the snapshot."""
    target_pages = staged(
        bloom_filter_join(
            detail_pages, targets.selectExpr("detail_url AS url"), ["url"], "left_semi"
        )
    )
    documents = pages.build_documents(pages.get_latest_pages(target_pages)).selectExpr(
        "url AS detail_url",
        "facility_name",
        "fetched_at AS retrieved_at",
        "sections",
        "summary_lines",
    )
    write_snapshot(
        documents.withColumn("source_label", F.lit(source_label)),
        path,
        scope,
        generated_at,
    )
    return read_snapshot(targets.sparkSession, path)


def replay_snapshot(path: str, store: Store) -> FacilitySyncResult:
    """Load the store from a snapshot alone: insert missing facilities, then append all events.

    Snapshots contain no owner or location data; the next sync populates owner and commune.
    """
    snapshot = read_snapshot(store.spark, path)
    table = store.table(FACILITIES)
    incoming = snapshot.selectExpr(
        "detail_url AS facility_id", "detail_url", "retrieved_at AS last_scraped_at"
    )
    null_columns = {
        name: F.lit(None) for name in FACILITIES.columns if name not in incoming.columns
    }
    new_facilities = incoming.join(table.read(), "facility_id", "left_anti")
    inserted = staged(new_facilities).withColumns(
        {**null_columns, "outcome": F.lit("inserted")}
    )
    if not inserted.isEmpty():
        table.append(inserted)
    return FacilitySyncResult(inserted, append_events(_extract_events(snapshot), store))


def upsert_facilities(listing_rows: DataFrame, store: Store) -> DataFrame:
    """Upsert listing rows, one per `detail_url`, and return the full table with each row's `outcome`.

    Only new and changed facilities are written. The write is skipped if the input is empty.
    """
    incoming = listing_rows.selectExpr(
        "detail_url AS facility_id",
        "owner_name",
        "commune",
        "detail_url",
        "fetched_at AS last_scraped_at",
    )
    table = store.table(FACILITIES)
    version = table.version()
    merged = staged(prepare_upsert(table.read(), incoming, FACILITIES.key))
    if not merged.isEmpty():
        table.patch(
            merged.filter("is_news").select(*FACILITIES.columns), based_on=version
        )
    return with_upsert_outcome(table.read(), merged, FACILITIES.key)


def _extract_events(snapshot: DataFrame) -> DataFrame:
    sections = snapshot.selectExpr("*", "explode(sections) AS (section_id, content)")
    rows = sections.selectExpr(
        "*", "posexplode(content.rows) AS (place, cells)"
    ).selectExpr(
        "detail_url AS url",
        "retrieved_at AS fetched_at",
        "section_id",
        "place + 1 AS row_pos",
        "cells",
    )
    return pages.convert_to_events(rows)
