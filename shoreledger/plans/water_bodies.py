"""Aggregate and compare published readings by water body."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreledger.operators.correlation import compute_correlations
from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.medians import get_max_group_size, aggregate_with_medians
from shoreledger.plans.series import SERIES_KEY, filter_usable_readings
from shoreledger.settings import PublishScope
from shoreledger.sources.workspace import checkpoint_eagerly

# Readings are only aggregated together if they match on these columns.
QUANTITY_KEY = ("matrix", "analyte", "unit")


def roll_up_analytes(published: DataFrame) -> DataFrame:
    """Aggregate each quantity at three grains: per water body and year, per water body, and overall."""
    readings = filter_usable_readings(published).withColumn(
        "year", F.year("sample_date")
    )
    # Flag each station's first reading at each grain so that distinct counts become sums.
    with_prior_year = readings.withColumn(
        "prior_year",
        F.lag("year").over(Window.partitionBy(*SERIES_KEY).orderBy("year")),
    )
    readings_by_grain = with_prior_year.selectExpr(
        *QUANTITY_KEY,
        "measured",
        """stack(3, 'body_year', water_body, year, NOT prior_year <=> year,
                    'body', water_body, NULL, prior_year IS NULL,
                    'all', NULL, NULL, prior_year IS NULL) AS (grain, water_body, reading_year, is_first_of_station)""",
    )
    keys = [*QUANTITY_KEY, "grain", "water_body", "reading_year"]
    return aggregate_with_medians(
        readings_by_grain,
        keys,
        {"median_measured": "measured"},
        dict(
            n_readings="count(*)",
            n_stations="count_if(is_first_of_station)",
            mean_measured="avg(measured)",
            max_measured="max(measured)",
        ),
        largest=get_max_group_size(readings, QUANTITY_KEY),
    ).select(
        *keys,
        "n_readings",
        "n_stations",
        "mean_measured",
        "median_measured",
        "max_measured",
    )


def compare_bay_with_sites(
    published: DataFrame, scope: PublishScope = PublishScope()
) -> DataFrame:
    """Compute the bay level, the comparison-site level and their ratio for each quantity and year.

    A level is the median of station means, so stations are weighted equally regardless of sampling frequency.
    """
    keys = [*QUANTITY_KEY, "reading_year"]
    readings = (
        filter_usable_readings(published)
        .filter(scope.holds_body())
        .withColumn("reading_year", F.year("sample_date"))
    )
    station_means = aggregate_by(
        readings, [*SERIES_KEY, "reading_year"], mean="avg(measured)"
    )
    means_by_site_type = station_means.select(
        *keys,
        F.when(scope.is_bay(), F.col("mean")).alias("in_bay"),
        F.when(~scope.is_bay(), F.col("mean")).alias("elsewhere"),
    )
    return aggregate_with_medians(
        checkpoint_eagerly(means_by_site_type),
        keys,
        {"bay_level": "in_bay", "comparison_level": "elsewhere"},
        {"bay_stations": "count(in_bay)", "comparison_stations": "count(elsewhere)"},
    ).selectExpr(
        *keys,
        "bay_stations",
        "comparison_stations",
        "bay_level",
        "comparison_level",
        "try_divide(bay_level, comparison_level) AS ratio",
    )


def compute_analyte_correlations(
    published: DataFrame, min_pairs: int = 10
) -> DataFrame:
    """Compute pairwise analyte correlations per water body and matrix, over visits that measured both analytes."""
    correlations = compute_correlations(
        filter_usable_readings(published),
        keys=["water_body", "matrix"],
        occasion=["station", "sample_date"],
        variable=["analyte", "unit"],
        value="measured",
        min_pairs=min_pairs,
    )
    return correlations.selectExpr(
        "water_body",
        "matrix",
        "a.analyte AS analyte_a",
        "a.unit AS unit_a",
        "b.analyte AS analyte_b",
        "b.unit AS unit_b",
        "n_pairs",
        "correlation",
    )
