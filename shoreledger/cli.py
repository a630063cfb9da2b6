"""Command-line interface with one subcommand per schedulable job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import SparkSession

from shoreledger.jobs import event_upkeep, facilities_sync, refresh
from shoreledger.jobs.cleaning import ExportSource, clean_export
from shoreledger.jobs.intake import ingest_reports
from shoreledger.jobs.readings_sync import publish_cleaned, sync_readings
from shoreledger.jobs.store_setup import set_up_store
from shoreledger.plans import listings
from shoreledger.queries.catalog import all_queries
from shoreledger.session import build_session
from shoreledger.settings import (
    REGISTER_LABEL,
    CleaningRules,
    FacilityScope,
    PublishScope,
)
from shoreledger.sources import schemas
from shoreledger.sources.deliveries import read_delivery_folder
from shoreledger.sources.store import Store
from shoreledger.sources.tables import read_parquet
from shoreledger.streaming import facilities, readings, reports, syncs
from shoreledger.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    await_all,
    read_parquet_stream,
)

# Maps each stream name to its job and the table spec of its input files.
STREAMS = {
    "replicates": (readings.start_replicate_collapse, schemas.RAW_READINGS),
    "intake": (reports.start_intake, schemas.REPORT_SUBMISSIONS),
    "hourly-reports": (reports.start_hourly_counts, schemas.COMMUNITY_REPORTS),
    "episodes": (reports.start_episodes, schemas.COMMUNITY_REPORTS),
    "case-feed": (facilities.start_case_feed, schemas.FACILITY_PAGES),
    "case-status": (facilities.start_case_status, schemas.FACILITY_EVENTS),
    "sync-alerts": (syncs.start_alerts, schemas.SYNC_RUNS),
}

_PATH_HELP = {
    "store": "folder of the store",
    "output": "folder for the run's files",
    "export": "the raw lab results",
    "cleaned": "folder of one cleaning run",
    "deliveries": "folder of delivered CSV and ZIP files",
    "listing-pages": "Parquet table of saved result pages",
    "facility-pages": "Parquet table of saved detail pages",
    "snapshot": "folder of one snapshot",
    "submissions": "Parquet table of requests to the report form",
    "inbox": "folder in which Parquet files arrive",
    "tables": "folder of input tables, or a store",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Job exceptions propagate so that the process exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.run(build_session(f"shoreledger {options.command}"), options)


def _run_setup(spark: SparkSession, options: Namespace) -> None:
    """Create missing store tables and validate all keys."""
    set_up_store(Store(spark, options.store), options.load_from).show()


def _run_clean(spark: SparkSession, options: Namespace) -> None:
    """Clean an export and write the clean table and data-quality reports."""
    clean_export(
        spark,
        _export_from_options(options),
        options.output,
        _rules_from_options(options),
    )


def _run_sync_readings(spark: SparkSession, options: Namespace) -> None:
    """Clean an export and upsert the published water bodies (monthly)."""
    sync_readings(
        _export_from_options(options),
        options.output,
        Store(spark, options.store),
        _scope_from_options(options),
        _rules_from_options(options),
    )


def _run_publish(spark: SparkSession, options: Namespace) -> None:
    """Upsert the published water bodies from the clean table of an earlier run."""
    publish_cleaned(
        options.cleaned, Store(spark, options.store), _scope_from_options(options)
    )


def _run_refresh(spark: SparkSession, options: Namespace) -> None:
    """Merge newly delivered files into the stored clean dataset."""
    store = Store(spark, options.store)
    rules = _rules_from_options(options)
    if options.first_export:
        refresh.initialize_clean_dataset(
            read_parquet(spark, options.first_export, schemas.RAW_READINGS),
            store,
            rules,
        )
    changes_df = refresh.refresh_clean_dataset(
        read_delivery_folder(spark, options.deliveries, store), store, rules
    )
    changes_df.groupBy("outcome").count().show()


def _run_sync_facilities(spark: SparkSession, options: Namespace) -> None:
    """Snapshot the monitored facilities and store them with their events (weekly)."""
    scope = FacilityScope(
        options.region,
        tuple(options.communes),
        tuple(options.targets),
        options.excludes,
    )
    paths = options.listing_pages, options.facility_pages, options.output
    facilities_sync.sync_facilities(
        *paths, Store(spark, options.store), scope, source_label=options.source_label
    )


def _run_replay_snapshot(spark: SparkSession, options: Namespace) -> None:
    """Load facilities and events from the snapshot of a sync whose store write failed."""
    facilities_sync.replay_snapshot(options.snapshot, Store(spark, options.store))


def _run_upsert_facilities(spark: SparkSession, options: Namespace) -> None:
    """Upsert every listed facility, regardless of region or owner."""
    listings_df = listings.listing_rows(
        read_parquet(spark, options.listing_pages, schemas.LISTING_PAGES)
    )
    facilities_sync.upsert_facilities(
        listings.get_latest_listings(listings_df), Store(spark, options.store)
    )


def _run_append_events(spark: SparkSession, options: Namespace) -> None:
    """Append events from saved pages that are not already in the store."""
    pages_df = read_parquet(spark, options.facility_pages, schemas.FACILITY_PAGES)
    event_upkeep.append_new_events(pages_df, Store(spark, options.store))


def _run_compact_events(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate the stored events and write one row per distinct event."""
    event_upkeep.compact_events(Store(spark, options.store))


def _run_backfill_dates(spark: SparkSession, options: Namespace) -> None:
    """Backfill missing dates of stored events from their raw rows."""
    event_upkeep.backfill_event_dates(Store(spark, options.store)).groupBy(
        "date_state"
    ).count().show()


def _run_delete_stale(spark: SparkSession, options: Namespace) -> None:
    """Delete facilities not seen since the cutoff date, along with their events."""
    cutoff = datetime.combine(options.since, time.min, timezone.utc)
    event_upkeep.delete_stale_facilities(Store(spark, options.store), cutoff)


def _run_intake(spark: SparkSession, options: Namespace) -> None:
    """Ingest report form submissions into the store."""
    ingest_reports(
        read_parquet(spark, options.submissions, schemas.REPORT_SUBMISSIONS),
        Store(spark, options.store),
    )


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on an inbox folder."""
    job, spec = STREAMS[options.name]
    trigger = (
        {"processingTime": options.every} if options.every else AVAILABLE_NOW_TRIGGER
    )
    await_all(
        job(
            read_parquet_stream(spark, options.inbox, spec, options.max_files),
            Store(spark, options.store),
            trigger,
        )
    )


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query and show the first rows or save the full result."""
    result_df = all_queries()[options.name](spark, options.tables)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shoreledger")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *path_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}",
                required=True,
                metavar="PATH",
                help=_PATH_HELP[path_arg],
            )
        return subparser

    setup_parser = add_command("setup", _run_setup, "store")
    setup_parser.add_argument(
        "--load-from",
        metavar="PATH",
        help="folder of input tables to fill new tables from",
    )

    _add_cleaning_args(
        _add_format_args(add_command("clean", _run_clean, "export", "output"))
    )
    _add_scope_args(
        _add_cleaning_args(
            _add_format_args(
                add_command(
                    "sync-readings", _run_sync_readings, "export", "output", "store"
                )
            )
        )
    )
    _add_scope_args(add_command("publish", _run_publish, "cleaned", "store"))

    refresh_parser = _add_cleaning_args(
        add_command("refresh", _run_refresh, "deliveries", "store")
    )
    refresh_parser.add_argument(
        "--first-export", metavar="PATH", help="Parquet table to start the dataset from"
    )

    facilities_parser = add_command(
        "sync-facilities",
        _run_sync_facilities,
        "listing-pages",
        "facility-pages",
        "output",
        "store",
    )
    facilities_parser.add_argument("--region", default=FacilityScope.region)
    facilities_parser.add_argument(
        "--communes", nargs="+", default=FacilityScope.communes
    )
    facilities_parser.add_argument(
        "--targets",
        nargs="+",
        default=FacilityScope.targets,
        help="fragments of company names",
    )
    facilities_parser.add_argument(
        "--excludes",
        default=FacilityScope.excludes,
        help="a note on what the targets leave out",
    )
    facilities_parser.add_argument(
        "--source-label",
        default=REGISTER_LABEL,
        help="the register's name in the snapshot",
    )

    add_command("replay-snapshot", _run_replay_snapshot, "snapshot", "store")
    add_command("upsert-facilities", _run_upsert_facilities, "listing-pages", "store")
    add_command("append-events", _run_append_events, "facility-pages", "store")
    add_command("compact-events", _run_compact_events, "store")
    add_command("backfill-dates", _run_backfill_dates, "store")

    delete_parser = add_command("delete-unseen", _run_delete_stale, "store")
    delete_parser.add_argument(
        "--since",
        required=True,
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="a UTC date",
    )

    add_command("intake", _run_intake, "submissions", "store")

    stream_parser = add_command("stream", _run_stream, "inbox", "store")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--max-files", type=int, help="take at most this many files into one batch"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else stop when caught up",
    )

    query_parser = add_command("query", _run_query, "tables")
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--save", metavar="PATH", help="new folder for the result, as Parquet"
    )
    return parser


def _add_format_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--form",
        choices=["parquet", "csv", "deliveries"],
        default=ExportSource.form,
        help="of the export",
    )
    parser.add_argument(
        "--one-line-records",
        action="store_true",
        help="no CSV field holds a line break: split files",
    )
    return parser


def _add_scope_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--bay", nargs="*", default=PublishScope.bay, help="the bay's water bodies"
    )
    parser.add_argument(
        "--comparison",
        nargs="*",
        default=PublishScope.comparison,
        help="its comparison sites",
    )
    return parser


def _add_cleaning_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--keywords",
        nargs="+",
        help="keep only water bodies whose name contains one of these",
    )
    parser.add_argument(
        "--replicates", choices=["mean", "latest"], default=CleaningRules.replicates
    )
    parser.add_argument(
        "--drop-unparsed",
        action="store_true",
        help="leave out results whose value is no number",
    )
    parser.add_argument(
        "--blank-mixed-units",
        action="store_true",
        help="give no value to samples that mix units",
    )
    parser.add_argument(
        "--min-point-readings", type=int, default=CleaningRules.min_point_readings
    )
    parser.add_argument(
        "--outlier-degrees", type=float, default=CleaningRules.outlier_degrees
    )
    return parser


def _export_from_options(options: Namespace) -> ExportSource:
    return ExportSource(
        options.export, options.form, quoted_line_breaks=not options.one_line_records
    )


def _scope_from_options(options: Namespace) -> PublishScope:
    return PublishScope(tuple(options.bay), tuple(options.comparison))


def _rules_from_options(options: Namespace) -> CleaningRules:
    return CleaningRules(
        keywords=tuple(options.keywords) if options.keywords else None,
        replicates=options.replicates,
        drop_unparsed=options.drop_unparsed,
        blank_mixed_units=options.blank_mixed_units,
        min_point_readings=options.min_point_readings,
        outlier_degrees=options.outlier_degrees,
    )
