"""Queries on stored compliance events and their associated cases."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shoreledger.jobs import event_upkeep
from shoreledger.operators.groups import aggregate_by
from shoreledger.plans import cases, events, pages
from shoreledger.queries.inputs import create_seeded_store, resolve_output_folder
from shoreledger.sources.schemas import FACILITIES, FACILITY_EVENTS, FACILITY_PAGES
from shoreledger.sources.tables import read_table

# Facilities not seen by any sync since this cutoff are considered stale.
UNSEEN_SINCE = datetime(2026, 1, 1, tzinfo=timezone.utc)


def events_append_new(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Append new events from the saved pages to the store and return the appended rows."""
    store = create_seeded_store(
        spark,
        tables,
        resolve_output_folder(spark, output, "events"),
        FACILITIES,
        FACILITY_EVENTS,
    )
    appended = event_upkeep.append_new_events(
        read_table(spark, tables, FACILITY_PAGES), store
    )
    return appended.select(
        "page_id",
        "section_label",
        "row_pos",
        "facility_id",
        "case_ref",
        "case_status",
        "scraped_at",
    )


def event_orphan_check(spark: SparkSession, tables: str) -> DataFrame:
    """Count stored and incoming events with no matching stored facility, per facility id."""
    columns = ["facility_id", "case_ref", "scraped_at"]
    stored = read_table(spark, tables, FACILITY_EVENTS).selectExpr(
        "'stored' AS origin", *columns
    )
    incoming = pages.extract_events(
        read_table(spark, tables, FACILITY_PAGES)
    ).selectExpr("'incoming' AS origin", *columns)
    return events.count_orphan_events(
        stored.unionByName(incoming), read_table(spark, tables, FACILITIES)
    )


def facility_cascade_delete(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: datetime = UNSEEN_SINCE,
) -> DataFrame:
    """Cascade-delete facilities not seen since `cutoff` and return every facility's event counts before and after."""
    store = create_seeded_store(
        spark,
        tables,
        resolve_output_folder(spark, output, "cascade"),
        FACILITIES,
        FACILITY_EVENTS,
    )
    facility_table = store.table(FACILITIES)
    event_table = store.table(FACILITY_EVENTS)
    facilities_before = facility_table.read()
    events_before = event_table.read()
    event_upkeep.delete_stale_facilities(store, cutoff)
    return (
        facilities_before.select("facility_id")
        .join(
            facility_table.read().selectExpr("facility_id", "false AS is_deleted"),
            "facility_id",
            "left",
        )
        .join(
            aggregate_by(events_before, ["facility_id"], n_events_before="count(*)"),
            "facility_id",
            "left",
        )
        .join(
            aggregate_by(
                event_table.read(), ["facility_id"], n_events_after="count(*)"
            ),
            "facility_id",
            "left",
        )
        .fillna({"is_deleted": True, "n_events_before": 0, "n_events_after": 0})
    )


def event_log_compaction(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the event table to one row per distinct event and return the result."""
    store = create_seeded_store(
        spark,
        tables,
        resolve_output_folder(spark, output, "compaction"),
        FACILITY_EVENTS,
    )
    return event_upkeep.compact_events(store).drop("raw_json")


def event_date_formats(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the date formats in the stored events' raw rows, with each format's share."""
    return events.profile_date_formats(read_table(spark, tables, FACILITY_EVENTS))


def event_date_backfill(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Backfill missing dates from the raw rows where the format is unambiguous, and return every event's date."""
    store = create_seeded_store(
        spark, tables, resolve_output_folder(spark, output, "backfill"), FACILITY_EVENTS
    )
    return event_upkeep.backfill_event_dates(store).select(
        "event_id", "date_text", "event_date", "date_state"
    )


def case_status_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each case's status history with validity intervals."""
    return cases.status_history(read_table(spark, tables, FACILITY_EVENTS))


def vanished_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Find cases no longer listed on their facility's page, with their last known status."""
    return cases.vanished(
        read_table(spark, tables, FACILITY_EVENTS),
        read_table(spark, tables, FACILITIES),
    )


def facility_compliance_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count total and open cases per facility for the dashboard."""
    return cases.compliance_summary(
        read_table(spark, tables, FACILITIES),
        read_table(spark, tables, FACILITY_EVENTS),
    )


def owner_sanction_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five owners in each commune by number of sanction procedures."""
    return cases.owner_ranking(
        read_table(spark, tables, FACILITIES),
        read_table(spark, tables, FACILITY_EVENTS),
    )
