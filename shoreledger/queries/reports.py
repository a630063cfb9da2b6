"""Queries that ingest citizen reports, map them, and link them to stations and facilities."""

from pyspark.sql import DataFrame, SparkSession

from shoreledger.jobs.intake import read_form_reports, ingest_reports
from shoreledger.plans import reports, submissions
from shoreledger.queries.inputs import create_seeded_store, resolve_output_folder
from shoreledger.sources.schemas import (
    COMMUNITY_REPORTS,
    FACILITIES,
    FACILITY_EVENTS,
    PUBLISHED_READINGS,
    REPORT_SUBMISSIONS,
)
from shoreledger.sources.tables import read_table


def report_submission_check(spark: SparkSession, tables: str) -> DataFrame:
    """Return the validation result for each submission to the public report form."""
    submissions_df, reports_df = (
        read_table(spark, tables, spec)
        for spec in (REPORT_SUBMISSIONS, COMMUNITY_REPORTS)
    )
    return submissions.validate_submissions(submissions_df, reports_df).select(
        "submission_id", "verdict", "given_id"
    )


def report_intake(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest form submissions and return the reports added to the store, with defaults filled in."""
    store = create_seeded_store(
        spark, tables, resolve_output_folder(spark, output, "intake"), COMMUNITY_REPORTS
    )
    ingest_reports(read_table(spark, tables, REPORT_SUBMISSIONS), store)
    return read_form_reports(store)


def report_double_submissions(spark: SparkSession, tables: str) -> DataFrame:
    """Find stored reports that duplicate an earlier report under a new id and therefore inflate counts."""
    return reports.find_duplicate_submissions(
        read_table(spark, tables, COMMUNITY_REPORTS)
    )


def reports_map_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Count reports per map cell, month and type for a heat map."""
    return reports.count_by_map_cell(read_table(spark, tables, COMMUNITY_REPORTS))


def report_nearest_station(spark: SparkSession, tables: str) -> DataFrame:
    """Find the nearest monitoring station within 10 km of each report."""
    reports_df, readings_df = (
        read_table(spark, tables, spec)
        for spec in (COMMUNITY_REPORTS, PUBLISHED_READINGS)
    )
    return reports.with_nearest_station(reports_df, readings_df).select(
        "report_id", "water_body", "station", "distance_km"
    )


def report_readings_before_after(spark: SparkSession, tables: str) -> DataFrame:
    """Join each report to its nearest station's last readings before it and first readings after it."""
    reports_df, readings_df = (
        read_table(spark, tables, spec)
        for spec in (COMMUNITY_REPORTS, PUBLISHED_READINGS)
    )
    return reports.find_readings_before_after(reports_df, readings_df)


def facility_complaint_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize reports by nearest facility, alongside that facility's sanction history."""
    input_dfs = (
        read_table(spark, tables, spec)
        for spec in (FACILITIES, FACILITY_EVENTS, COMMUNITY_REPORTS)
    )
    return reports.build_complaint_profiles(*input_dfs)


def report_incident_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster reports into incidents and track each incident's movement along the shore."""
    return reports.cluster_incidents(read_table(spark, tables, COMMUNITY_REPORTS))
