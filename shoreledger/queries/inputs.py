"""Shared query helpers for reading input tables, resolving output folders and seeding stores."""

from pyspark.sql import DataFrame, SparkSession

from shoreledger.jobs.store_setup import create_tables
from shoreledger.plans.readings import typed
from shoreledger.sources.files import Folder
from shoreledger.sources.schemas import RAW_READINGS, TableSpec
from shoreledger.sources.store import Store
from shoreledger.sources.tables import read_table
from shoreledger.sources.workspace import generate_output_path


def read_typed_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Read the raw readings and parse them into typed columns."""
    return typed(read_table(spark, tables, RAW_READINGS))


def resolve_output_folder(
    spark: SparkSession, output: str | None, prefix: str
) -> Folder:
    """Return the given output folder, or a generated one whose name starts with `prefix`."""
    return Folder(spark, output or generate_output_path(spark, prefix))


def create_seeded_store(
    spark: SparkSession, tables: str, folder: Folder, *specs: TableSpec
) -> Store:
    """Create a store in the output folder, seeded with copies of the given input tables."""
    store = Store(spark, folder / "store")
    create_tables(store, specs, tables)
    return store
