"""Per-series forecasts using ridge regression on log-transformed historical values.

Each series has its own model, and all are fitted in a single grouped aggregation.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.slopes import DAYS_PER_YEAR
from shoreledger.plans.series import SERIES_KEY, filter_usable_readings

# Values are clipped to within this factor of the series median so that outliers do not distort the fit.
MAX_FACTOR = 2.0

# Ridge penalty on the slope, in squared years. It shrinks the slope by half for a series of about 13 yearly readings.
SLOPE_PENALTY = 200.0

# Bounds log-scale predictions so that `exp` returns a finite, positive double.
_MAX_LOG = 700


def fit(published: DataFrame, cutoff: date, min_readings: int = 3) -> DataFrame:
    """Fit a log-linear model to each series with at least `min_readings` readings before `cutoff`, returning its
    `last_known` value, log-scale `level` at the cutoff and yearly log-scale `slope`.
    """
    history = _with_log_features(published, cutoff).filter(
        F.col("sample_date") < cutoff
    )
    with_median = history.withColumn(
        "middle", F.median("log_value").over(Window.partitionBy(*SERIES_KEY))
    )
    clipped_sql = f"least(greatest(log_value, middle - ln({MAX_FACTOR})), middle + ln({MAX_FACTOR}))"
    models = aggregate_by(
        with_median.selectExpr("*", f"{clipped_sql} AS tamed"),
        SERIES_KEY,
        n_readings="count(*)",
        last_known="max_by(measured, sample_date)",
        mean_log="avg(tamed)",
        mean_years="avg(years)",
        slope=f"regr_sxy(tamed, years) / (regr_sxx(tamed, years) + {SLOPE_PENALTY})",
    )
    return models.filter(F.col("n_readings") >= min_readings).selectExpr(
        *SERIES_KEY, "last_known", "mean_log - slope * mean_years AS level", "slope"
    )


def predict(models: DataFrame, published: DataFrame, cutoff: date) -> DataFrame:
    """Return the readings on or after `cutoff` with their `predicted` value, for series that have a fitted model."""
    holdout = _with_log_features(published, cutoff).filter(
        F.col("sample_date") >= cutoff
    )
    return holdout.join(models, list(SERIES_KEY)).selectExpr(
        "reading_id",
        "measured",
        "last_known",
        f"exp(least(greatest(level + slope * years, -{_MAX_LOG}), {_MAX_LOG})) AS predicted",
    )


def _with_log_features(published: DataFrame, cutoff: date) -> DataFrame:
    return (
        filter_usable_readings(published)
        .filter("measured > 0")
        .withColumns(
            {
                "log_value": F.ln("measured"),
                "years": F.datediff("sample_date", F.lit(cutoff)) / DAYS_PER_YEAR,
            }
        )
    )
