"""Time series of published readings, for the dashboard's map and charts.

The store's key allows one reading per series per day. Series size is therefore bounded by the date range, however many
rows a station or water body has, so a plain window partitioned by series is safe from skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoreledger.functions.parsing import is_finite
from shoreledger.operators.groups import last_by, aggregate_by
from shoreledger.operators.slopes import compute_theil_sen_trends
from shoreledger.plans.replicates import UNIT_CONFLICT
from shoreledger.plans.stations import STATION_KEY
from shoreledger.settings import Bounds

# Units are never converted, so each unit forms a separate series.
SERIES_KEY = ("water_body", "station", "matrix", "analyte", "unit")

# Scales the median absolute deviation (MAD) so that scores are in standard deviations for normally distributed values.
_MAD_SCALE = 0.6745


def is_usable() -> Column:
    """Check that a published reading is comparable: it has a finite value and a single known unit."""
    return is_finite("measured") & (F.col("unit") != UNIT_CONFLICT)


def filter_usable_readings(published: DataFrame) -> DataFrame:
    """Keep published readings that have a finite value and a single known unit."""
    return published.filter(is_usable())


def get_latest_positions(published: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """Return the latest published in-bounds coordinates for each station."""
    order_cols = ["sample_date", "reading_id"]
    in_bounds = published.filter(bounds.holds_point()).select(
        *STATION_KEY, *order_cols, "lat", "lon"
    )
    return last_by(in_bounds, STATION_KEY, order_cols).drop(*order_cols)


def get_latest_readings(published: DataFrame) -> DataFrame:
    """Return the latest reading for each series, with its position and the previous reading."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("sample_date")
    with_previous = filter_usable_readings(published).withColumns(
        {
            "prior_date": F.lag("sample_date").over(window),
            "prior_measured": F.lag("measured").over(window),
        }
    )
    return aggregate_by(
        with_previous,
        SERIES_KEY,
        latest="max(struct(sample_date, measured, lat, lon, prior_date, prior_measured))",
        n_readings="count(*)",
    ).select(*SERIES_KEY, "latest.*", "n_readings")


def compute_rolling_means(published: DataFrame, window_days: int = 730) -> DataFrame:
    """Compute each series' rolling count, mean and maximum over the `window_days` ending on each reading's date."""
    trailing_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("day").rangeBetween(1 - window_days, 0)
    )
    return (
        filter_usable_readings(published)
        .withColumn("day", F.unix_date("sample_date"))
        .select(
            "reading_id",
            "sample_date",
            "measured",
            F.count("*").over(trailing_window).alias("n_window"),
            F.avg("measured").over(trailing_window).alias("window_mean"),
            F.max("measured").over(trailing_window).alias("window_max"),
        )
    )


def compute_trends(published: DataFrame, min_readings: int = 8) -> DataFrame:
    """Compute Theil-Sen trends for series with enough readings. Unlike least squares, this is robust to outliers."""
    return compute_theil_sen_trends(
        filter_usable_readings(published),
        SERIES_KEY,
        "sample_date",
        "measured",
        min_readings,
    )


def detect_anomalies(
    published: DataFrame, min_readings: int = 8, max_score: float = 3.5
) -> DataFrame:
    """Find readings whose absolute modified z-score (Iglewicz and Hoaglin, 1993) per series exceeds `max_score`."""
    series_window = Window.partitionBy(*SERIES_KEY)
    with_median = filter_usable_readings(published).withColumns(
        {
            "series_median": F.median("measured").over(series_window),
            "n_readings": F.count("*").over(series_window),
        }
    )
    with_mad = with_median.filter(F.col("n_readings") >= min_readings).withColumn(
        "series_mad",
        F.expr("median(abs(measured - series_median))").over(series_window),
    )
    scored = with_mad.selectExpr(
        "reading_id",
        *SERIES_KEY,
        "sample_date",
        "measured",
        "series_median",
        "series_mad",
        f"try_divide({_MAD_SCALE}D * (measured - series_median), series_mad) AS score",
    )
    return scored.filter(F.abs("score") > max_score)


def find_sampling_gaps(published: DataFrame, max_days: int = 366) -> DataFrame:
    """Find visits after which a station was not sampled for more than `max_days`.

    For a station's last visit, `gap_to` is null and the gap is measured to the latest sample date across all stations.
    """
    max_sample_date = published.agg(F.max("sample_date")).scalar()
    visits = published.select(
        *STATION_KEY, F.col("sample_date").alias("gap_from")
    ).distinct()
    gaps = visits.withColumn(
        "gap_to",
        F.lead("gap_from").over(Window.partitionBy(*STATION_KEY).orderBy("gap_from")),
    )
    return gaps.withColumn(
        "gap_days", F.datediff(F.coalesce("gap_to", max_sample_date), "gap_from")
    ).filter(F.col("gap_days") > max_days)
