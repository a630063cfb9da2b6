"""Queries that clean raw lab results and report on their quality."""

from pyspark.sql import DataFrame, SparkSession

from shoreledger.functions.parsing import null_if_missing
from shoreledger.jobs.cleaning import clean_readings
from shoreledger.operators.sampling import stratified_sample
from shoreledger.plans import quality, readings, replicates, stations
from shoreledger.plans.readings import SAMPLE_KEY
from shoreledger.queries.inputs import resolve_output_folder, read_typed_readings
from shoreledger.settings import REGION_KEYWORDS, CleaningRules
from shoreledger.sources.schemas import RAW_READINGS
from shoreledger.sources.sinks import write_csv, write_parquet
from shoreledger.sources.tables import read_table
from shoreledger.sources.workspace import checkpoint_eagerly


def readings_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the numbers, coordinates and dates of every lab result. Unparseable values become null."""
    return read_typed_readings(spark, tables).select("row_no", *readings.TYPED_COLUMNS)


def readings_clean_national(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the clean national dataset, one row per sample, and write it along with its reports."""
    raw_df = read_table(spark, tables, RAW_READINGS)
    return clean_readings(
        raw_df, resolve_output_folder(spark, output, "clean") / "national"
    ).clean


def readings_clean_regional(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    keywords: tuple[str, ...] = REGION_KEYWORDS,
) -> DataFrame:
    """Build the clean dataset and reports using only rows from water bodies that match the keywords."""
    raw_df = read_table(spark, tables, RAW_READINGS)
    return clean_readings(
        raw_df,
        resolve_output_folder(spark, output, "clean") / "regional",
        CleaningRules(keywords),
    ).clean


def readings_clean_strict(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Clean with strict rules: drop unparsed results, null out mixed-unit means and flag single-reading points."""
    rules = CleaningRules(
        drop_unparsed=True, blank_mixed_units=True, min_point_readings=2
    )
    raw_df = read_table(spark, tables, RAW_READINGS)
    return clean_readings(
        raw_df, resolve_output_folder(spark, output, "clean") / "strict", rules
    ).clean


def value_parse_failures(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a report of lab results whose value cannot be parsed as a number."""
    failures_df = readings.find_parse_failures(read_typed_readings(spark, tables))
    return write_csv(
        failures_df,
        resolve_output_folder(spark, output, "reports") / "value_parse_failures",
    )


def value_failure_causes(spark: SparkSession, tables: str) -> DataFrame:
    """Count parse failures per laboratory and analyte by cause: missing, digit grouping, detection limit or other."""
    return quality.count_parse_failure_causes(read_typed_readings(spark, tables))


def unkeyed_readings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine lab results that cannot be assigned to a sample because a key or date is missing."""
    unkeyed_df = readings.find_unkeyed_rows(read_table(spark, tables, RAW_READINGS))
    quarantined_df = write_parquet(
        unkeyed_df,
        resolve_output_folder(spark, output, "quarantine") / "unkeyed_readings",
    )
    return readings.typed(quarantined_df).select(
        "row_no", *SAMPLE_KEY, "date_text", "measured", "lacking"
    )


def unit_conflict_rows(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a report of all lab results from samples with mixed units."""
    raw_df = read_table(spark, tables, RAW_READINGS)
    conflicts_df = replicates.get_sample_results(
        raw_df, replicates.find_mixed_unit_samples(readings.typed(raw_df))
    )
    report_df = write_csv(
        conflicts_df, resolve_output_folder(spark, output, "reports") / "unit_conflicts"
    )
    return report_df.select(
        "row_no",
        *SAMPLE_KEY,
        "measured",
        "unit",
        "laboratory",
        "n_units",
        "n_source_rows",
    )


def replicates_keep_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Collapse each sample to its last reported value, including the mean for comparison."""
    aggregates_df = replicates.compute_partial_aggregates(
        read_typed_readings(spark, tables)
    )
    return replicates.finalize_samples(
        aggregates_df, CleaningRules(replicates="latest")
    ).selectExpr(
        *SAMPLE_KEY,
        "last_result.row_no AS last_row_no",
        "measured",
        "mean_measured",
        "unit",
        "n_source_rows",
        "value_range",
        "laboratory",
    )


def readings_quality_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Return a single row of data quality counters for the cleaning of the national export."""
    readings_df = read_typed_readings(spark, tables)
    positions_df = checkpoint_eagerly(
        stations.resolve_positions(stations.count_points(readings_df))
    )
    names_df = stations.select_canonical_names(stations.count_names(readings_df))
    samples_df = replicates.finalize_samples(
        replicates.compute_partial_aggregates(readings_df)
    )
    return quality.counters(
        readings_df,
        names_df,
        positions_df,
        stations.coordinate_issues(positions_df),
        samples_df,
    )


def water_body_census(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the water bodies in the export, flagging those that are regional, published or on the watchlist."""
    return quality.profile_water_bodies(read_typed_readings(spark, tables))


def thousandfold_suspects(spark: SparkSession, tables: str) -> DataFrame:
    """Find values that parsed successfully but are probably off by a factor of 1,000."""
    return quality.find_thousandfold_outliers(read_typed_readings(spark, tables))


def replicate_agreement_by_lab(spark: SparkSession, tables: str) -> DataFrame:
    """Measure replicate agreement per laboratory and analyte to show whether averaging is safe."""
    return quality.compute_replicate_agreement(read_typed_readings(spark, tables))


def analyte_unit_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Find analytes that were reported in multiple units over the years."""
    return quality.detect_unit_drift(read_typed_readings(spark, tables))


def approx_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each analyte's national background levels using approximate quantiles."""
    return quality.estimate_value_quantiles(read_typed_readings(spark, tables))


def approx_station_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct station and visit counts for each analyte, per year and across all years."""
    return quality.estimate_station_coverage(read_typed_readings(spark, tables))


def readings_review_sample(
    spark: SparkSession, tables: str, output: str | None = None, seed: int = 1
) -> DataFrame:
    """Write a reproducible 10% sample of raw results, stratified by water body, for trial runs and manual review."""
    raw_df = read_table(spark, tables, RAW_READINGS).filter(
        null_if_missing("water_body").isNotNull()
    )
    sampled_df = stratified_sample(
        raw_df, ["water_body"], "row_no", one_in=10, seed=seed
    )
    return write_parquet(
        sampled_df,
        resolve_output_folder(spark, output, "sample") / "raw_readings.parquet",
    ).selectExpr(
        "water_body",
        "draw_no",
        "n_in_group AS n_in_body",
        "row_no",
        "station",
        "value_text",
    )
