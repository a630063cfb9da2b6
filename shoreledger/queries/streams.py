"""Queries that backfill a streaming job from an input table and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreledger.jobs.intake import read_form_reports
from shoreledger.queries.inputs import create_seeded_store, resolve_output_folder
from shoreledger.sources.schemas import (
    COMMUNITY_REPORTS,
    FACILITIES,
    FACILITY_EVENTS,
    FACILITY_PAGES,
    RAW_READINGS,
    REPORT_SUBMISSIONS,
    SYNC_RUNS,
    TableSpec,
)
from shoreledger.sources.store import Store
from shoreledger.sources.tables import read_table
from shoreledger.streaming import facilities, readings, reports, syncs
from shoreledger.streaming.runner import StreamingJob, backfill


def stream_report_intake(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the reports stored by the streaming intake, with retried submissions deduplicated."""
    store = _run_backfill(
        spark,
        tables,
        output,
        REPORT_SUBMISSIONS,
        reports.start_intake,
        COMMUNITY_REPORTS,
    )
    return read_form_reports(store)


def stream_report_hourly(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Live hourly counts of reports by type, corrected as late reports arrive."""
    store = _run_backfill(
        spark, tables, output, COMMUNITY_REPORTS, reports.start_hourly_counts
    )
    return store.table(reports.HOURLY_REPORTS).read()


def stream_report_episodes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Detect pollution episodes in the stream as bursts of reports within one map cell."""
    return reports.current_episodes(
        _run_backfill(spark, tables, output, COMMUNITY_REPORTS, reports.start_episodes)
    )


def stream_replicate_collapse(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Collapse replicate readings incrementally as lab results stream in."""
    store = _run_backfill(
        spark, tables, output, RAW_READINGS, readings.start_replicate_collapse
    )
    return store.table(readings.COLLAPSED_READINGS).read()


def stream_facility_events(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build a feed of new cases and status changes from a stream of facility detail pages."""
    store = _run_backfill(
        spark, tables, output, FACILITY_PAGES, facilities.start_case_feed, FACILITIES
    )
    return store.table(facilities.CASE_FEED).read()


def stream_case_status(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Track each case's current status from events that may arrive out of order."""
    store = _run_backfill(
        spark, tables, output, FACILITY_EVENTS, facilities.start_case_status
    )
    return store.table(facilities.CASE_STATUS).read()


def stream_sync_alerts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream the run log, emitting one alert when a source starts failing and one when it recovers."""
    return (
        _run_backfill(spark, tables, output, SYNC_RUNS, syncs.start_alerts)
        .table(syncs.SYNC_ALERTS)
        .read()
    )


def _run_backfill(
    spark: SparkSession,
    tables: str,
    output: str | None,
    source: TableSpec,
    job: StreamingJob,
    *stored: TableSpec
) -> Store:
    """Seed a store with the `stored` tables, replay `source` through `job` in arrival order, and return the store."""
    folder = resolve_output_folder(spark, output, "stream")
    store = create_seeded_store(spark, tables, folder, *stored)
    # Report ids are random; all other tables assign ids in arrival order.
    arrival_order = (
        F.unix_micros("created_at")
        if source is COMMUNITY_REPORTS
        else F.col(source.id_column)
    )
    backfill(
        read_table(spark, tables, source),
        source,
        arrival_order,
        job,
        store,
        folder / source.name,
    )
    return store
