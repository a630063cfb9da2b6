"""Queries on the names and positions of monitoring stations."""

from pyspark.sql import DataFrame, SparkSession

from shoreledger.plans import stations
from shoreledger.queries.inputs import resolve_output_folder, read_typed_readings
from shoreledger.sources.sinks import write_csv
from shoreledger.sources.workspace import checkpoint_eagerly


def station_canonical_names(spark: SparkSession, tables: str) -> DataFrame:
    """Return each station's most common name, flagging stations with inconsistent names."""
    return stations.select_canonical_names(
        stations.count_names(read_typed_readings(spark, tables))
    )


def station_name_variants(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a report of stations that appear under multiple names, with a count for each name."""
    variants_df = stations.find_name_variants(
        stations.count_names(read_typed_readings(spark, tables))
    )
    return write_csv(
        variants_df, resolve_output_folder(spark, output, "reports") / "name_variants"
    )


def station_name_triage(spark: SparkSession, tables: str) -> DataFrame:
    """Classify station name variants as formatting differences, misspellings or distinct names."""
    return stations.classify_name_variants(
        stations.count_names(read_typed_readings(spark, tables))
    )


def station_canonical_points(spark: SparkSession, tables: str) -> DataFrame:
    """Return each station's canonical position: the most common valid coordinate pair in its history."""
    return stations.select_canonical_points(
        _compute_station_positions(read_typed_readings(spark, tables))
    )


def readings_located(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich each lab result with its station name, repaired coordinates and coordinate source."""
    readings_df = read_typed_readings(spark, tables)
    return stations.with_station_location(
        readings_df, _build_station_directory(readings_df)
    ).select(
        "row_no",
        "water_body",
        "station",
        "place_name",
        "name_flag",
        "lat",
        "lon",
        "coord_source",
    )


def coordinate_issues(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a report of stations that are spatial outliers in their water body or have no valid coordinates."""
    issues_df = stations.coordinate_issues(
        checkpoint_eagerly(
            _compute_station_positions(read_typed_readings(spark, tables))
        )
    )
    return write_csv(
        issues_df, resolve_output_folder(spark, output, "reports") / "coordinate_issues"
    )


def coordinate_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """Count the stations and readings with invalid coordinates per water body, and how many were repaired."""
    return stations.coordinate_recovery(
        _compute_station_positions(read_typed_readings(spark, tables))
    )


def coordinate_outlier_rounds(spark: SparkSession, tables: str) -> DataFrame:
    """Remove coordinate outliers iteratively to detect stations that were masked by earlier outliers."""
    return stations.remove_outliers_iteratively(station_canonical_points(spark, tables))


def station_identity_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group station codes into probable sites, linking them transitively by shared coordinates or names."""
    return stations.resolve_station_identities(
        _build_station_directory(read_typed_readings(spark, tables))
    )


def water_body_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of possibly duplicate water bodies by name, shared stations and position, for manual review."""
    return stations.find_water_body_overlaps(
        _compute_station_positions(read_typed_readings(spark, tables))
    )


def _compute_station_positions(readings_df: DataFrame) -> DataFrame:
    return stations.resolve_positions(stations.count_points(readings_df))


def _build_station_directory(readings_df: DataFrame) -> DataFrame:
    return stations.build_directory(
        stations.select_canonical_names(stations.count_names(readings_df)),
        _compute_station_positions(readings_df),
    )
