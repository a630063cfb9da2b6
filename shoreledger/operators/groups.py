"""Per-group row selection and aggregation without window functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreledger.operators.joins import join_group_aggregates
from shoreledger.sources.workspace import checkpoint_eagerly


def aggregate_by(df: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by `keys` and compute each SQL expression in `aggregates`, aliased to its keyword."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{expression} AS {name}") for name, expression in aggregates.items())
    )


def first_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the first row of each group, ordered by `order_by`. Each task shuffles only one row per group."""
    return _select_row_per_group(df, keys, order_by, F.min_by)


def last_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row of each group, ordered by `order_by`."""
    return _select_row_per_group(df, keys, order_by, F.max_by)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add group-level SQL aggregates to each row. Rows with a null key get nulls."""
    df = checkpoint_eagerly(df)
    return join_group_aggregates(
        df, aggregate_by(df, keys, _size="count(*)", **aggregates), keys, "_size"
    ).drop("_size")


def _select_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return selected.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
