"""Queries that set up the public store and publish readings to it."""

from pyspark.sql import DataFrame, SparkSession

from shoreledger.jobs.cleaning import ExportSource
from shoreledger.jobs.readings_sync import sync_readings, write_request_bodies
from shoreledger.jobs.store_setup import set_up_store
from shoreledger.plans import publishing, replicates, stations
from shoreledger.queries.inputs import (
    create_seeded_store,
    resolve_output_folder,
    read_typed_readings,
)
from shoreledger.settings import PublishScope
from shoreledger.sources.schemas import PUBLISHED_READINGS, RAW_READINGS, SYNC_RUNS
from shoreledger.sources.tables import read_table, table_path


def store_setup(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run store setup twice to show it is idempotent, and return the key checks for the five store tables."""
    store = create_seeded_store(
        spark, tables, resolve_output_folder(spark, output, "setup")
    )
    set_up_store(store, tables)
    return set_up_store(store, tables).drop("n_ids")


def readings_monthly_sync(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the monthly sync and return each stored reading with its outcome, prior id and prior sync time."""
    folder = resolve_output_folder(spark, output, "monthly-sync")
    store = create_seeded_store(spark, tables, folder, PUBLISHED_READINGS, SYNC_RUNS)
    return sync_readings(
        ExportSource(table_path(tables, RAW_READINGS)), folder.path, store
    ).selectExpr(
        *publishing.PUBLISHED_COLUMNS,
        "outcome",
        "IF(outcome = 'inserted', NULL, reading_id) AS prior_id",
        "IF(outcome = 'inserted', NULL, synced_at) AS prior_synced_at",
    )


def publish_rows(
    spark: SparkSession, tables: str, scope: PublishScope = PublishScope()
) -> DataFrame:
    """Return the clean readings for the bay and its comparison sites, formatted for the store."""
    # No published column depends on another water body, so the scope filter can be applied before any shuffle.
    readings_df = read_typed_readings(spark, tables).filter(scope.holds_body())
    points_df = stations.with_coord_source(
        stations.resolve_positions(stations.count_points(readings_df))
    )
    return publishing.select_rows_to_publish(
        replicates.build_clean_samples(readings_df, points_df), scope
    )


def publish_batches(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the rows to publish as batched JSON request bodies and return each batch's totals."""
    return write_request_bodies(
        publish_rows(spark, tables),
        resolve_output_folder(spark, output, "publish") / "requests",
    )


def publish_key_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Find readings that would collide in the store because its key does not include the matrix."""
    return publishing.find_key_collisions(read_typed_readings(spark, tables))


def publish_change_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Diff the export against the store to preview new, revised and missing rows, without writing anything."""
    return publishing.preview_changes(
        publish_rows(spark, tables), read_table(spark, tables, PUBLISHED_READINGS)
    )
