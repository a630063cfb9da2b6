"""Queries that parse saved facility register pages and sync them to the store."""

from pyspark.sql import DataFrame, SparkSession

from shoreledger.functions.sql import literals
from shoreledger.jobs.facilities_sync import (
    replay_snapshot,
    sync_facilities,
    take_snapshot,
    upsert_facilities,
)
from shoreledger.jobs.run_log import utc_now
from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import skew_join
from shoreledger.plans import listings, pages, register
from shoreledger.queries.inputs import create_seeded_store, resolve_output_folder
from shoreledger.settings import FacilityScope
from shoreledger.sources.schemas import (
    FACILITIES,
    FACILITY_EVENTS,
    FACILITY_PAGES,
    LISTING_PAGES,
    SYNC_RUNS,
)
from shoreledger.sources.tables import read_table, table_path
from shoreledger.sources.workspace import checkpoint_eagerly, staged


def listing_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Parse facility rows and detail links from all saved listing pages."""
    return listings.listing_rows(read_table(spark, tables, LISTING_PAGES))


def listing_crawl_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each listing crawl fetched every page and reached the last one."""
    return listings.check_crawl_completeness(read_table(spark, tables, LISTING_PAGES))


def target_facilities(spark: SparkSession, tables: str) -> DataFrame:
    """Return the deduplicated facilities listed for the target region, communes and companies."""
    return listings.select_target_facilities(listing_rows(spark, tables))


def target_fetch_status(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each target facility has a detail page usable by the weekly sync, and the reason if not."""
    return register.get_fetch_status(
        staged(target_facilities(spark, tables)),
        read_table(spark, tables, FACILITY_PAGES),
    )


def facility_section_status(spark: SparkSession, tables: str) -> DataFrame:
    """Return each detail page's heading and the row count or placeholder note of each section."""
    sections = pages.parse_sections(read_table(spark, tables, FACILITY_PAGES))
    return sections.select("page_id", "section_id", "facility_name", "n_rows", "note")


def facility_section_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the table rows of every detail page section, with cells keyed by column header."""
    rows = pages.parse_section_rows(read_table(spark, tables, FACILITY_PAGES))
    return rows.select("page_id", "section_id", "row_pos", "cells")


def facility_event_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Extract sanction procedures, inspections and interim measures from all detail pages as event rows."""
    return pages.extract_events(read_table(spark, tables, FACILITY_PAGES))


def facility_plain_language(spark: SparkSession, tables: str) -> DataFrame:
    """Build a plain-language summary of each detail page."""
    return pages.build_text_summaries(read_table(spark, tables, FACILITY_PAGES))


def monitoring_subcomponents(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise which environmental components the facilities' monitoring reports cover, and how often."""
    return register.summarize_monitored_components(
        read_table(spark, tables, FACILITY_PAGES)
    )


def monitoring_report_lapses(spark: SparkSession, tables: str) -> DataFrame:
    """Check, per permit, whether facilities file monitoring reports at the frequency the register requires."""
    return register.find_reporting_gaps(read_table(spark, tables, FACILITY_PAGES))


def section_header_drift(spark: SparkSession, tables: str) -> DataFrame:
    """List each section's header layouts and when they were observed."""
    return register.summarize_header_layouts(read_table(spark, tables, FACILITY_PAGES))


def facility_page_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Find facility sections with rows added or removed between consecutive fetches."""
    return register.detect_page_changes(read_table(spark, tables, FACILITY_PAGES))


def facility_holder_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group facilities connected by shared permit holders."""
    return register.group_facilities_by_holder(
        read_table(spark, tables, FACILITY_PAGES)
    )


def facility_snapshot(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a JSON snapshot of the target facilities, read it back and return a summary."""
    snapshot = _take_snapshot(
        spark, tables, resolve_output_folder(spark, output, "snapshot") / "snapshot"
    )
    ordered_section_ids = f"array({literals(pages.ALL_SECTIONS)})"
    return snapshot.selectExpr(
        "detail_url",
        "facility_name",
        "retrieved_at",
        f"transform({ordered_section_ids}, id -> size(sections[id].rows)) AS section_rows",
        f"transform({ordered_section_ids}, id -> sections[id].note) AS section_notes",
        "summary_lines",
    )


def facility_snapshot_replay(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Replay a snapshot into the store and return the appended events, flagging those for new facilities."""
    folder = resolve_output_folder(spark, output, "replay")
    _take_snapshot(spark, tables, folder / "snapshot")
    result = replay_snapshot(
        folder / "snapshot",
        create_seeded_store(spark, tables, folder, FACILITIES, FACILITY_EVENTS),
    )
    return skew_join(
        result.events,
        result.facilities.select("facility_id", "outcome"),
        ["facility_id"],
    ).selectExpr(
        "facility_id",
        "section_label",
        "row_pos",
        "case_ref",
        "case_status",
        "scraped_at",
        "outcome IS NOT NULL AS new_facility",
    )


def facilities_weekly_sync(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the weekly sync and return each stored facility with its outcome and its appended and total event counts."""
    folder = resolve_output_folder(spark, output, "weekly-sync")
    store = create_seeded_store(
        spark, tables, folder, FACILITIES, FACILITY_EVENTS, SYNC_RUNS
    )
    page_table_paths = (
        table_path(tables, spec) for spec in (LISTING_PAGES, FACILITY_PAGES)
    )
    result = sync_facilities(*page_table_paths, folder.path, store)
    appended_counts = aggregate_by(
        result.events, ["facility_id"], n_appended="count(*)"
    )
    total_counts = aggregate_by(
        store.table(FACILITY_EVENTS).read(), ["facility_id"], n_events="count(*)"
    )
    with_counts = result.facilities.join(appended_counts, "facility_id", "left").join(
        total_counts, "facility_id", "left"
    )
    return with_counts.fillna(0, ["n_appended", "n_events"])


def facility_upsert_national(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert all listed facilities and return each stored facility with its outcome and listing row count."""
    store = create_seeded_store(
        spark, tables, resolve_output_folder(spark, output, "facilities"), FACILITIES
    )
    latest_listings = checkpoint_eagerly(
        listings.get_latest_listings(listing_rows(spark, tables))
    )
    counts = latest_listings.selectExpr("detail_url AS facility_id", "n_listed")
    return (
        upsert_facilities(latest_listings, store)
        .join(counts, "facility_id", "left")
        .fillna(0, ["n_listed"])
    )


def _take_snapshot(spark: SparkSession, tables: str, path: str) -> DataFrame:
    targets = staged(target_facilities(spark, tables))
    return take_snapshot(
        targets,
        read_table(spark, tables, FACILITY_PAGES),
        path,
        FacilityScope(),
        utc_now(),
    )
