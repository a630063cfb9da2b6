"""Tests that a stream restarted after a mid-batch crash produces the same tables as an uninterrupted run.

Streams whose results do not depend on arrival order are also tested with out-of-order input.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame

from shoreledger import session
from shoreledger.jobs.intake import (
    read_rejected_submissions,
    read_form_reports,
    ingest_reports,
)
from shoreledger.jobs.store_setup import create_tables
from shoreledger.queries.statements import build_statement
from shoreledger.queries.streams import stream_replicate_collapse
from shoreledger.sources import schemas
from shoreledger.sources.schemas import TableSpec
from shoreledger.sources.store import Store
from shoreledger.sources.tables import read_table
from shoreledger.streaming import facilities, readings, reports, syncs
from shoreledger.streaming.runner import StreamingJob, await_all, read_parquet_stream
from tests.by_hand.facilities import stream_facility_events
from tests.by_hand.reports import report_intake, report_submission_check
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import stopped_at
from tests.support.tables import load, run_sql, utc, write_table


@dataclass(frozen=True)
class StreamCase:
    """A streaming job, the tables whose commits trigger a simulated crash, and (actual, expected) reader pairs."""

    job: StreamingJob
    source: TableSpec
    takes_any_order: bool
    stops: list[str]
    results: list[tuple[Callable[[Store], DataFrame], Callable[[str], list[dict]]]]


def table_reader(spec: TableSpec, *columns: str) -> Callable[[Store], DataFrame]:
    return lambda store: store.table(spec).read().select(*columns or spec.columns)


def sql_reference(query_name: str, columns: str = "*") -> Callable[[str], list[dict]]:
    return lambda tables_dir: run_sql(
        f"SELECT {columns} FROM ({build_statement(query_name)})", tables_dir
    )


STREAM_CASES = {
    "intake": StreamCase(
        reports.start_intake,
        schemas.REPORT_SUBMISSIONS,
        False,
        ["submission_ledger", "community_reports"],
        [(lambda store: read_form_reports(store).drop("report_id"), report_intake)],
    ),
    "hourly counts": StreamCase(
        reports.start_hourly_counts,
        schemas.COMMUNITY_REPORTS,
        True,
        ["hourly_reports"],
        [(table_reader(reports.HOURLY_REPORTS), sql_reference("stream_report_hourly"))],
    ),
    "episodes": StreamCase(
        reports.start_episodes,
        schemas.COMMUNITY_REPORTS,
        True,
        ["report_episodes"],
        [(reports.current_episodes, sql_reference("stream_report_episodes"))],
    ),
    "replicates": StreamCase(
        readings.start_replicate_collapse,
        schemas.RAW_READINGS,
        True,
        ["value_parse_failures"],
        [
            (
                table_reader(readings.COLLAPSED_READINGS),
                sql_reference("stream_replicate_collapse"),
            ),
            (
                table_reader(readings.VALUE_PARSE_FAILURES),
                sql_reference("value_parse_failures"),
            ),
            (
                table_reader(readings.UNKEYED_READINGS, "row_no", "lacking"),
                sql_reference("unkeyed_readings", "row_no, lacking"),
            ),
        ],
    ),
    "case feed": StreamCase(
        facilities.start_case_feed,
        schemas.FACILITY_PAGES,
        False,
        ["case_feed"],
        [(table_reader(facilities.CASE_FEED), stream_facility_events)],
    ),
    "case status": StreamCase(
        facilities.start_case_status,
        schemas.FACILITY_EVENTS,
        True,
        ["case_status"],
        [(table_reader(facilities.CASE_STATUS), sql_reference("stream_case_status"))],
    ),
    "alerts": StreamCase(
        syncs.start_alerts,
        schemas.SYNC_RUNS,
        False,
        ["sync_alerts", "source_health"],
        [(table_reader(syncs.SYNC_ALERTS), sql_reference("stream_sync_alerts"))],
    ),
}


@pytest.mark.parametrize("stream", STREAM_CASES.values(), ids=STREAM_CASES)
def test_crash_after_commit_does_not_lose_or_duplicate_rows(
    spark, store, awkward_tables, tmp_path, stream
):
    create_tables(
        store, [schemas.FACILITIES, schemas.COMMUNITY_REPORTS], awkward_tables
    )
    rows = load(awkward_tables, stream.source)
    input_dir = tmp_path / "inbox"
    midpoint = len(rows) // 2
    first_batch, second_batch = (
        (rows[1::2], rows[::2])
        if stream.takes_any_order
        else (rows[:midpoint], rows[midpoint:])
    )

    def process_available() -> None:
        await_all(
            stream.job(read_parquet_stream(spark, str(input_dir), stream.source), store)
        )

    write_table(input_dir / "first", stream.source, first_batch)
    process_available()
    write_table(input_dir / "second", stream.source, second_batch)
    for table_name in stream.stops:
        with stopped_at(table_name, "after"):
            process_available()
    process_available()

    for read_actual, compute_expected in stream.results:
        assert_same_rows(read_actual(store), compute_expected(awkward_tables))


def test_late_report_merges_two_episodes(spark, store, tmp_path):
    def process_reports_at(*hours: int) -> list[tuple]:
        rows = [
            dict(
                report_id=str(hour),
                happened_at=utc(2026, 1, 1, hour),
                lat=-33.0,
                lon=-71.5,
            )
            for hour in hours
        ]
        write_table(tmp_path / "inbox" / str(hours[0]), schemas.COMMUNITY_REPORTS, rows)
        await_all(
            reports.start_episodes(
                read_parquet_stream(
                    spark, str(tmp_path / "inbox"), schemas.COMMUNITY_REPORTS
                ),
                store,
            )
        )
        return sorted(
            (row["began_at"], row["n_reports"])
            for row in collect_rows(reports.current_episodes(store))
        )

    assert process_reports_at(0, 1, 2, 14, 15, 16) == [
        (utc(2026, 1, 1, 0), 3),
        (utc(2026, 1, 1, 14), 3),
    ]
    assert process_reports_at(8) == [(utc(2026, 1, 1, 0), 7)]


def test_intake_processes_each_submission_once_and_preserves_existing_reports(
    spark, store, awkward_tables
):
    create_tables(store, [schemas.COMMUNITY_REPORTS], awkward_tables)
    table = store.table(schemas.COMMUNITY_REPORTS)
    existing_df = table.read()
    for _ in range(2):
        ingest_reports(
            read_table(spark, awkward_tables, schemas.REPORT_SUBMISSIONS), store
        )

    ingested_df = read_form_reports(store)
    assert_same_rows(
        table.read(),
        existing_df.unionByName(ingested_df.drop("submission_id", "given_id")),
    )
    assert (
        table.read()
        .groupBy("report_id")
        .count()
        .filter("count > 1 OR NOT length(report_id) <=> 36")
        .isEmpty()
    )
    assert ingested_df.filter("given_id <> report_id").isEmpty()
    verdicts_df = (
        read_rejected_submissions(store)
        .select("submission_id", "verdict")
        .union(ingested_df.selectExpr("submission_id", "'accepted'"))
    )
    expected = [
        (row["submission_id"], row["verdict"])
        for row in report_submission_check(awkward_tables)
    ]
    assert sorted(map(tuple, verdicts_df.collect())) == expected


def test_large_backfill_uses_more_partitions(
    spark, configure, monkeypatch, awkward_tables, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "2"})
    n_rows = read_table(spark, awkward_tables, schemas.RAW_READINGS).count()
    monkeypatch.setattr(session, "ROWS_PER_TASK", n_rows // 15)
    collapsed_df = stream_replicate_collapse(spark, awkward_tables, str(tmp_path))
    assert_same_rows(
        collapsed_df,
        run_sql(build_statement("stream_replicate_collapse"), awkward_tables),
    )

    assert (
        len(list(tmp_path.glob("store/streams/collapsed_readings/state/0/[0-9]*"))) >= 5
    )
    assert collapsed_df.rdd.getNumPartitions() >= max(
        3, collapsed_df.count() / session.ROWS_PER_TASK
    )
    assert session.get_shuffle_partitions(spark) == 2
