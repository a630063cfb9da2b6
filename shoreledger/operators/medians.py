"""Exact medians for groups of any size, in bounded memory.

Spark's `median` keeps a counter for every distinct value of a group in a single task. Clamping values to an interval
that contains the middle values does not change the median. For each oversized group, quantile sketches narrow such an
interval until few values lie strictly inside it, and the built-in aggregate then runs on the clamped values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import skew_join
from shoreledger.sources.workspace import staged

MAX_VALUES = 200_000

# A sketch splits the open interval into this many buckets. Each boundary's rank error is at most a tenth of a bucket.
_QUANTILE_BUCKETS = 1_000
_QUANTILE_ACCURACY = 10 * _QUANTILE_BUCKETS

# Allow five buckets: up to two for the middle values, one of margin on each side, and under one for boundary error.
_RETAINED_FRACTION = 5 / _QUANTILE_BUCKETS


def get_max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group, or 0 if `df` is empty."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def aggregate_with_medians(
    df: DataFrame,
    keys: Sequence[str],
    medians: Mapping[str, str],
    aggregates: Mapping[str, str] | None = None,
    largest: int | None = None,
    max_values: int = MAX_VALUES,
) -> DataFrame:
    """Return one row per group with exact medians, averaging the middle two values for even counts. Nulls are ignored.

    Args:
        medians: maps each median's output name to an input column of finite doubles.
        aggregates: additional SQL aggregates, keyed by output name.
        largest: a known upper bound on group size, which avoids counting rows.
        max_values: the maximum number of distinct values per group that a task may hold.
    """
    if largest is None:
        largest = get_max_group_size(df, keys)
    value_exprs = dict(medians)
    if largest > max_values:
        # Struct equality is null-safe for fields, so groups with a null key are narrowed like any other.
        keyed = df = df.withColumn("_group", F.struct(*keys))
        oversized_groups = staged(
            keyed.groupBy("_group")
            .count()
            .filter(f"count > {max_values}")
            .select("_group")
        )
        for name, value_col in medians.items():
            bounds = _find_median_bounds(
                keyed, oversized_groups, value_col, largest, max_values
            )
            df = skew_join(
                df,
                bounds.selectExpr("_group", f"struct(low, high) AS _{name}"),
                ["_group"],
            )
            value_exprs[
                name
            ] = f"""CASE WHEN {value_col} < _{name}.low THEN _{name}.low
                                    WHEN {value_col} > _{name}.high THEN _{name}.high ELSE {value_col} END"""
    return aggregate_by(
        df,
        keys,
        **{name: f"median({expr})" for name, expr in value_exprs.items()},
        **(aggregates or {}),
    )


def _find_median_bounds(
    df: DataFrame,
    groups: DataFrame,
    value_col: str,
    n_candidates: float,
    max_values: int,
) -> DataFrame:
    """Return `low` and `high` bounds per group that enclose its middle values and at most `max_values` others."""
    bounds = groups.selectExpr(
        "_group", "double('-inf') AS low", "double('inf') AS high"
    )
    value_in_bounds = f"IF({value_col} > low AND {value_col} < high, {value_col}, NULL)"
    probabilities = ", ".join(
        f"{step / _QUANTILE_BUCKETS}D" for step in range(_QUANTILE_BUCKETS + 1)
    )
    while n_candidates > max_values:
        sketches = aggregate_by(
            skew_join(df.select("_group", value_col), bounds, ["_group"], "inner"),
            ["_group", "low", "high"],
            n=f"count({value_col})",
            n_below=f"count_if({value_col} <= low)",
            n_inside=f"count({value_in_bounds})",
            cuts=f"percentile_approx({value_in_bounds}, array({probabilities}), {_QUANTILE_ACCURACY})",
        )
        with_bound_indices = sketches.selectExpr(
            "*",
            f"floor(try_divide(((n + 1) DIV 2 - n_below) * {_QUANTILE_BUCKETS}, n_inside)) - 1 AS cut_below",
            f"ceil(try_divide((n DIV 2 + 1 - n_below) * {_QUANTILE_BUCKETS}, n_inside)) + 1 AS cut_above",
        )
        bounds = staged(
            with_bound_indices.selectExpr(
                "_group",
                f"IF(cut_below >= 0, cuts[int(least(cut_below, {_QUANTILE_BUCKETS}))], low) AS low",
                f"IF(cut_above <= {_QUANTILE_BUCKETS}, cuts[int(greatest(cut_above, 0))], high) AS high",
            )
        )
        n_candidates *= _RETAINED_FRACTION
    return bounds
