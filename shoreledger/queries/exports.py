"""Queries on delivered export files."""

from pyspark.sql import DataFrame, SparkSession

from shoreledger.jobs.cleaning import clean_deliveries, load_deliveries, read_notices
from shoreledger.jobs.refresh import refresh_clean_dataset, initialize_clean_dataset
from shoreledger.queries.inputs import create_seeded_store, resolve_output_folder
from shoreledger.sources import deliveries
from shoreledger.sources.archives import IS_ARCHIVE, summarize_archives, read_csv_chunks
from shoreledger.sources.schemas import EXPORT_FILES, RAW_READINGS
from shoreledger.sources.sinks import LARGE_VALUE_PARQUET_OPTIONS, write_parquet
from shoreledger.sources.tables import read_table


def export_archive_unpack(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Extract the selected CSVs to a table of chunks ready for parsing, and summarise each ZIP archive's contents."""
    chunks = read_csv_chunks(read_table(spark, tables, EXPORT_FILES).filter(IS_ARCHIVE))
    path = resolve_output_folder(spark, output, "archives") / "unpacked"
    return summarize_archives(
        write_parquet(chunks, path, **LARGE_VALUE_PARQUET_OPTIONS)
    )


def export_dialect_check(spark: SparkSession, tables: str) -> DataFrame:
    """Report each delivered file's delimiter, encoding and missing required columns."""
    return deliveries.check_dialects(read_table(spark, tables, EXPORT_FILES))


def export_rows_load(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load records from all usable deliveries into one raw table in file order, and quarantine the rest."""
    return load_deliveries(
        read_table(spark, tables, EXPORT_FILES),
        resolve_output_folder(spark, output, "deliveries").path,
    )


def export_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Return quarantined files and records, each with its rejection reason and evidence."""
    return deliveries.select_quarantined_rows(
        deliveries.parse_deliveries(read_table(spark, tables, EXPORT_FILES))
    )


def export_resent_files(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate deliveries of earlier files, whose records could be mistaken for replicates."""
    return deliveries.find_duplicate_files(read_table(spark, tables, EXPORT_FILES))


def readings_clean_from_exports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the clean dataset and its reports from the delivered files alone, and return the dataset."""
    return clean_deliveries(
        read_table(spark, tables, EXPORT_FILES),
        resolve_output_folder(spark, output, "clean").path,
    ).clean


def cleaning_run_notices(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Clean the delivered files and return the operator notices: skipped CSVs, unnamed stations and watched sites."""
    folder = resolve_output_folder(spark, output, "clean")
    clean_deliveries(read_table(spark, tables, EXPORT_FILES), folder.path)
    return read_notices(spark, folder.path)


def readings_incremental_refresh(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored clean dataset from the delivered files and return inserted or updated rows."""
    store = create_seeded_store(
        spark, tables, resolve_output_folder(spark, output, "refresh")
    )
    initialize_clean_dataset(read_table(spark, tables, RAW_READINGS), store)
    return refresh_clean_dataset(read_table(spark, tables, EXPORT_FILES), store)
