"""Theil-Sen trend estimation for daily time series.

The estimate is the median of all pairwise slopes, computed without materializing the pairs as rows. Spark collects each
series into an array, bounded at one reading per day. For long series the median is found by binary search on inversion
counts, at O(n log n) per count: a pair's slope is below `s` if and only if it is an inversion in `value - s * day`.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreledger.operators.groups import aggregate_by

DAYS_PER_YEAR = 365.25

# Up to this many readings, computing all pairwise slopes in one array is faster than the binary search.
_SHORT_SERIES_THRESHOLD = 1_000


def compute_theil_sen_trends(
    df: DataFrame,
    series_key: Sequence[str],
    date_col: str,
    value_col: str,
    min_readings: int,
) -> DataFrame:
    """Return one trend row per series with at least `min_readings` readings, and no fewer than two.

    Values must be finite and dates distinct within a series. Each row has `n_readings`, `first_date`, `last_date`, the
    Theil-Sen `slope_per_year`, and the counts of increasing (`n_rising`) and decreasing (`n_falling`) pairs.
    """
    collected = aggregate_by(
        df,
        series_key,
        n_readings="count(*)",
        first_date=f"min({date_col})",
        last_date=f"max({date_col})",
        points=f"sort_array(collect_list(struct(unix_date({date_col}) AS day, {value_col} AS value)))",
    ).where(F.col("n_readings") >= max(min_readings, 2))
    trend_udf = F.pandas_udf(
        _fit_trend_batch, "slope_per_year double, n_rising bigint, n_falling bigint"
    )
    fitted = collected.withColumn("trend", trend_udf("points.day", "points.value"))
    return fitted.select(
        *series_key, "n_readings", "first_date", "last_date", "trend.*"
    )


def _fit_trend_batch(days: pd.Series, values: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        map(_fit_trend, days, values),
        columns=["slope_per_year", "n_rising", "n_falling"],
    )


def _fit_trend(days: np.ndarray, values: np.ndarray) -> tuple[float, int, int]:
    n_pairs = len(days) * (len(days) - 1) // 2
    if len(days) <= _SHORT_SERIES_THRESHOLD:
        earlier, later = np.nonzero(days[:, None] < days)
        deltas = values[later] - values[earlier]
        slopes = np.sort(deltas / (days[later] - days[earlier]) * DAYS_PER_YEAR)
        median = (slopes[(n_pairs - 1) // 2] + slopes[n_pairs // 2]) / 2
        return median, np.count_nonzero(deltas > 0), np.count_nonzero(deltas < 0)

    days = days - days[len(days) // 2]
    n_rising = _count_inversions(-values)
    n_falling = _count_inversions(values)

    def find_slope_at_rank(rank: int) -> float:
        if rank <= n_falling:
            return -_find_kth_largest_slope(days, -values, rank)
        return (
            _find_kth_largest_slope(days, values, n_pairs + 1 - rank)
            if rank > n_pairs - n_rising
            else 0.0
        )

    median_ranks = {(n_pairs + 1) // 2, n_pairs // 2 + 1}
    return (
        np.mean([find_slope_at_rank(rank) for rank in median_ranks]) * DAYS_PER_YEAR,
        n_rising,
        n_falling,
    )


def _find_kth_largest_slope(days: np.ndarray, values: np.ndarray, k: int) -> float:
    """Return the `k`th largest slope, which must be positive.

    The binary search runs over int64 bit patterns, which sort in the same order as positive doubles.
    """
    values = values - np.median(values)
    low, high = 0, int(np.ptp(values).view(np.int64))
    while low < high:
        mid = (low + high) // 2
        if _count_inversions(np.int64(mid).view(np.float64) * days - values) >= k:
            low = mid + 1
        else:
            high = mid
    return float(np.int64(low).view(np.float64))


def _count_inversions(values: np.ndarray) -> int:
    """Count pairs whose earlier value is greater, by summing how far elements move left in a bottom-up merge sort."""
    runs = np.full(1 << (len(values) - 1).bit_length(), np.inf)
    runs[: len(values)] = values
    n_inversions, width = 0, 2
    while width <= runs.size:
        runs = runs.reshape(-1, width)
        sort_indices = np.argsort(runs, axis=1, kind="stable")
        n_inversions += int(np.maximum(sort_indices - np.arange(width), 0).sum())
        runs = np.take_along_axis(runs, sort_indices, axis=1)
        width *= 2
    return n_inversions
