"""Cleaning job that turns raw lab results into the clean dataset and data-quality reports for manual review.

Output folder layout:

    clean/                 the clean table as Parquet
    clean_csv/             the clean table as UTF-8 CSV, sorted by key; gzipped if it has more than `gzip_above` rows
    name_variants/         stations with multiple names
    coordinate_issues/     stations that are far from their water body or have no valid coordinate
    value_parse_failures/  results with a non-numeric value
    unit_conflicts/        all results for samples with mixed units
    unkeyed_readings/      results with an incomplete sample key
    water_bodies/          the water bodies covered by the run
    notices/               unnamed stations, monitored sites that appear or are missing, and skipped CSVs in archives
    quality_counters.json  the run's data-quality counters, written last

Reports are written even when empty, so that consumers never have to guess what a missing report means.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from shoreledger.operators.groups import aggregate_by
from shoreledger.plans import quality, readings, replicates, stations
from shoreledger.session import run_concurrently, shuffles_sized_for
from shoreledger.settings import CleaningRules
from shoreledger.sources import deliveries
from shoreledger.sources.files import Folder
from shoreledger.sources.schemas import RAW_COLUMNS, RAW_READINGS, require_columns
from shoreledger.sources.sinks import GZIP_OPTIONS, write_csv, write_parquet
from shoreledger.sources.source_csv import CSV_ORDER, read_source_csv
from shoreledger.sources.tables import read_parquet
from shoreledger.sources.workspace import checkpoint_eagerly, staged

logger = logging.getLogger(__name__)

_COUNTERS_FILE = "quality_counters.json"
_NOTICES = "notices"


@dataclass(frozen=True)
class ExportSource:
    """Location and format of raw lab results: a Parquet table, CSV files with a common header, or mixed deliveries.

    If no CSV field contains a line break, setting `quoted_line_breaks` to False saves one scan.
    """

    path: str
    form: Literal["parquet", "csv", "deliveries"] = "parquet"
    quoted_line_breaks: bool = True


@dataclass(frozen=True)
class CleaningResult:
    """The clean table written by a run and its data-quality counters."""

    clean: DataFrame
    counters: dict[str, int]


def clean_export(
    spark: SparkSession,
    export: ExportSource,
    output_path: str,
    rules: CleaningRules = CleaningRules(),
    gzip_above: int | None = None,
) -> CleaningResult:
    """Clean an export into the new folder `output_path`. Text files are parsed once and staged there as `records`."""
    if export.form == "deliveries":
        return clean_deliveries(
            deliveries.read_delivery_folder(spark, export.path),
            output_path,
            rules,
            gzip_above,
        )
    if export.form == "csv":
        records_df = read_source_csv(spark, export.path, export.quoted_line_breaks)
        staged_df = write_parquet(records_df, Folder(spark, output_path) / "records")
        return clean_readings(
            staged_df, output_path, rules, CSV_ORDER, gzip_above=gzip_above
        )
    return clean_readings(
        read_parquet(spark, export.path, RAW_READINGS),
        output_path,
        rules,
        gzip_above=gzip_above,
    )


def clean_readings(
    raw_df: DataFrame,
    output_path: str,
    rules: CleaningRules = CleaningRules(),
    order_columns: Sequence[str] = readings.EXPORT_ORDER,
    quarantined_df: DataFrame | None = None,
    gzip_above: int | None = None,
) -> CleaningResult:
    """Clean raw lab results into the new folder `output_path`, scanning the input four times.

    `order_columns` defines the source file order. `quarantined_df` holds the rows rejected during ingestion.
    """
    require_columns(raw_df.columns, [*order_columns, *RAW_COLUMNS], "the raw readings")
    spark = raw_df.sparkSession
    output_dir = Folder(raw_df.sparkSession, output_path)
    readings_df = readings.filter_by_region(readings.typed(raw_df), rules.keywords)

    counts_df = staged(stations.count_names_and_points(readings_df, order_columns))
    name_counts_df, positions_df = run_concurrently(
        spark,
        lambda: staged(stations.merge_name_counts(counts_df)),
        lambda: staged(
            stations.resolve_positions(
                stations.parse_point_counts(counts_df, rules.bounds)
            )
        ),
    )
    names_df = stations.select_canonical_names(name_counts_df)

    def write_samples() -> DataFrame:
        stations_df = stations.build_directory(names_df, positions_df, rules)
        enriched_df = replicates.build_clean_samples(
            readings_df,
            stations_df,
            order_columns,
            rules,
            stations.estimate_max_visit_size(counts_df),
        )
        return write_parquet(
            enriched_df.select(*replicates.CLEAN_COLUMNS, "has_mixed_units"),
            output_dir / "clean",
        )

    def report_invalid_readings() -> DataFrame:
        invalid_readings_df = checkpoint_eagerly(
            readings.find_invalid_readings(readings_df)
        )
        write_csv(
            readings.find_parse_failures(invalid_readings_df, order_columns),
            output_dir / "value_parse_failures",
        )
        write_csv(
            invalid_readings_df.filter(f"NOT ({readings.HAS_SAMPLE_KEY})").select(
                raw_df.columns
            ),
            output_dir / "unkeyed_readings",
        )
        return invalid_readings_df

    def report_water_bodies() -> None:
        water_bodies_df = aggregate_by(
            positions_df.dropna(subset="water_body"),
            ["water_body"],
            n_rows="sum(n_readings)",
        )
        write_csv(water_bodies_df, output_dir / "water_bodies")
        quality.build_notices(names_df, water_bodies_df, quarantined_df).write.json(
            output_dir / _NOTICES
        )

    def report_stations() -> DataFrame:
        write_csv(
            stations.find_name_variants(name_counts_df), output_dir / "name_variants"
        )
        return write_csv(
            stations.coordinate_issues(positions_df, rules),
            output_dir / "coordinate_issues",
        )

    with shuffles_sized_for(
        spark, positions_df.selectExpr("sum(n_readings)").first()[0] or 0
    ):
        samples_df, invalid_df, coordinate_issues_df, _ = run_concurrently(
            spark,
            write_samples,
            report_invalid_readings,
            report_stations,
            report_water_bodies,
        )
        clean_df = samples_df.select(*replicates.CLEAN_COLUMNS)
        mixed_unit_keys_df = samples_df.filter("has_mixed_units").select(
            *readings.SAMPLE_KEY
        )
        compression_options = (
            GZIP_OPTIONS
            if gzip_above is not None and clean_df.count() > gzip_above
            else {}
        )
        counters, *_ = run_concurrently(
            spark,
            lambda: quality.counters(
                invalid_df, names_df, positions_df, coordinate_issues_df, samples_df
            )
            .first()
            .asDict(),
            lambda: write_csv(
                clean_df.orderBy(*readings.SAMPLE_KEY),
                output_dir / "clean_csv",
                **compression_options,
            ),
            lambda: write_csv(
                replicates.get_sample_results(raw_df, mixed_unit_keys_df),
                output_dir / "unit_conflicts",
            ),
        )
    output_dir.create_text(_COUNTERS_FILE, json.dumps(counters, indent=2))
    logger.info("Cleaned readings into %s: %s", output_path, counters)
    return CleaningResult(clean_df, counters)


def read_clean_table(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the clean table from a previous run's output folder. Raise if that run did not finish cleaning."""
    output_dir = Folder(spark, output_path)
    if not output_dir.holds(_COUNTERS_FILE):
        raise FileNotFoundError(f"{output_path} holds no finished cleaning run")
    return spark.read.parquet(output_dir / "clean").select(*replicates.CLEAN_COLUMNS)


def read_notices(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the notices from a run's output folder."""
    return spark.read.schema(quality.NOTICE_COLUMNS).json(
        Folder(spark, output_path) / _NOTICES
    )


def load_deliveries(files_df: DataFrame, output_path: str) -> DataFrame:
    """Parse delivered files into the `records` table under `output_path` and return the valid records.

    Unreadable input does not fail the job; it is listed in the `quarantine` report with a reason.
    """
    return deliveries.select_valid_records(_ingest_files(files_df, output_path))


def clean_deliveries(
    files_df: DataFrame,
    output_path: str,
    rules: CleaningRules = CleaningRules(),
    gzip_above: int | None = None,
) -> CleaningResult:
    """Load delivered CSV files and ZIP archives and clean their records as a single export."""
    parsed_df = _ingest_files(files_df, output_path)
    valid_df = deliveries.select_valid_records(parsed_df)
    quarantined_df = deliveries.select_quarantined_rows(parsed_df)
    return clean_readings(
        valid_df,
        output_path,
        rules,
        deliveries.DELIVERY_ORDER,
        quarantined_df,
        gzip_above,
    )


def _ingest_files(files_df: DataFrame, output_path: str) -> DataFrame:
    output_dir = Folder(files_df.sparkSession, output_path)
    parsed_df = write_parquet(
        deliveries.parse_deliveries(files_df), output_dir / "records"
    )
    write_csv(deliveries.select_quarantined_rows(parsed_df), output_dir / "quarantine")
    return parsed_df
