"""Queries that feed the dashboard's map and charts from the published readings."""

from pyspark.sql import DataFrame, SparkSession

from shoreledger.plans import series, water_bodies
from shoreledger.sources.schemas import PUBLISHED_READINGS
from shoreledger.sources.tables import read_table


def station_latest_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest and previous values for each station and analyte."""
    return series.get_latest_readings(read_table(spark, tables, PUBLISHED_READINGS))


def station_rolling_means(spark: SparkSession, tables: str) -> DataFrame:
    """Return each reading with the trailing two-year mean and maximum of its series."""
    return series.compute_rolling_means(read_table(spark, tables, PUBLISHED_READINGS))


def station_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate an outlier-robust long-term trend for each station and analyte."""
    return series.compute_trends(read_table(spark, tables, PUBLISHED_READINGS))


def reading_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Find readings that deviate strongly from their station's baseline."""
    return series.detect_anomalies(read_table(spark, tables, PUBLISHED_READINGS))


def sampling_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find per-station sampling gaps longer than a year, and stations that stopped reporting."""
    return series.find_sampling_gaps(read_table(spark, tables, PUBLISHED_READINGS))


def body_analyte_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate each analyte by water body and year, with per-body subtotals and a grand total."""
    return water_bodies.roll_up_analytes(read_table(spark, tables, PUBLISHED_READINGS))


def bay_vs_comparison_sites(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the bay with its comparison sites by year and analyte."""
    return water_bodies.compare_bay_with_sites(
        read_table(spark, tables, PUBLISHED_READINGS)
    )


def analyte_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute analyte correlations within each water body, which may indicate a common source."""
    return water_bodies.compute_analyte_correlations(
        read_table(spark, tables, PUBLISHED_READINGS)
    )
