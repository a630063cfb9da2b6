"""Bidirectional (backward and forward) as-of join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import skew_join, bloom_filter_join
from shoreledger.sources.workspace import staged

# Width of the date buckets in the join key. This bounds the candidates per left row and series.
_BUCKET_DAYS = 64


def asof_join_before_after(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    series_keys: Sequence[str],
    left_date_col: str,
    right_date_col: str,
    max_days: int,
) -> DataFrame:
    """Join each left row to the nearest preceding and following right rows of every series that matches on `keys`.

    Returns the left columns, `series_keys`, and two structs of the remaining right columns: `before`, the latest row
    0 to `max_days` days earlier, and `after`, the earliest row 1 to `max_days` days later. At most one of them is null.
    `series_keys` must include `keys`. A series must have at most one row per day, so its date range bounds its size.

    Each right row is expanded into the date intervals it matches, which avoids joining every left row to the full
    history of its keys. Right rows and intervals with no nearby left row are pruned before the sort and the join,
    which requires a second scan of `left_df`.
    """
    value_cols = [name for name in right_df.columns if name not in series_keys]
    series_window = Window.partitionBy(*series_keys).orderBy("_day")
    bucketed_left = left_df.selectExpr(
        "*", f"floor(unix_date({left_date_col}) / {_BUCKET_DAYS}) AS _bucket"
    )
    buckets_by_key = staged(
        aggregate_by(bucketed_left, keys, _buckets="collect_set(_bucket)")
    )
    packed_right = right_df.select(
        *series_keys,
        F.unix_date(right_date_col).alias("_day"),
        F.struct(*value_cols).alias("_this"),
    )
    nearby_buckets = F.expr(
        _overlapping_buckets(f"_day - {max_days}", f"_day + {max_days}")
    )
    candidates = (
        bloom_filter_join(packed_right, buckets_by_key, keys, "inner")
        .withColumn("_buckets", nearby_buckets)
        .filter("size(_buckets) > 0")
    )
    with_neighbours = candidates.withColumns(
        {
            "_prior_day": F.lag("_day").over(series_window),
            "_next": F.lead("_this").over(series_window),
        }
    )
    # The first interval starts at the row's date. The second covers earlier days more than `max_days` after the previous row.
    intervals = with_neighbours.selectExpr(
        *series_keys,
        "_buckets",
        f"""inline(array(
            named_struct('_from', _day, '_to', least(_day + {max_days}, unix_date(_next.{right_date_col}) - 1),
                         'before', _this, 'after', _next),
            named_struct('_from', greatest(_day - {max_days}, _prior_day + {max_days} + 1), '_to', _day - 1,
                         'before', NULL, 'after', _this)))""",
    )
    bucketed_intervals = intervals.filter("_from <= _to").selectExpr(
        "*", f"explode({_overlapping_buckets('_from', '_to')}) AS _bucket"
    )
    matched = skew_join(
        bucketed_left, bucketed_intervals.drop("_buckets"), [*keys, "_bucket"], "inner"
    )
    after_within_tolerance = F.expr(
        f"IF(datediff(after.{right_date_col}, {left_date_col}) <= {max_days}, after, NULL)"
    )
    return (
        matched.filter(f"unix_date({left_date_col}) BETWEEN _from AND _to")
        .withColumn("after", after_within_tolerance)
        .drop("_bucket", "_from", "_to")
    )


def _overlapping_buckets(first_day: str, last_day: str) -> str:
    """Return a SQL expression that filters `_buckets` to those overlapping an inclusive range of days."""
    first_bucket, last_bucket = (
        f"floor(({day}) / {_BUCKET_DAYS})" for day in (first_day, last_day)
    )
    return f"filter(_buckets, _probed -> _probed >= {first_bucket} AND _probed <= {last_bucket})"
