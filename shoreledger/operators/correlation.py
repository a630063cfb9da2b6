"""Pearson correlations over pairwise-complete observations.

To avoid a self-join, each task pivots a batch of observations into a matrix and computes the moments of all variable
pairs at once. Spark then merges these central moments, which are numerically stable even with extreme outliers.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreledger.operators.groups import aggregate_by, with_group_aggregates
from shoreledger.session import get_shuffle_partitions

_MOMENT_COLUMNS = ["n", "mean_a", "mean_b", "squares_a", "squares_b", "products"]
_PAIR_KEY = ["part", "a", "b"]


def compute_correlations(
    df: DataFrame,
    keys: Sequence[str],
    occasion: Sequence[str],
    variable: Sequence[str],
    value: str,
    min_pairs: int,
) -> DataFrame:
    """Return one row per group of `keys` and pair of variables with at least `min_pairs` shared observations.

    The `occasion` columns identify an observation, which must have at most one finite value per variable. The result
    contains `keys`, the `variable` columns as structs `a` and `b` (with `a` < `b`), `n_pairs`, and `correlation`,
    which is null if either variable has zero variance.
    """
    # Range partitioning keeps a small group's observations in one batch and spreads a large group across tasks.
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *occasion
    )
    labelled = partitioned.withColumn("_label", F.to_json(F.struct(*variable)))
    observations = aggregate_by(
        labelled, [*keys, *occasion], seen=f"collect_list(struct(_label, {value}))"
    )
    batches = observations.sortWithinPartitions(*keys).select(
        F.to_json(F.struct(*keys)).alias("part"),
        F.col("seen._label").alias("labels"),
        F.col(f"seen.{value}").alias("values"),
    )
    schema = ", ".join(
        [
            *(f"{name} string" for name in _PAIR_KEY),
            *(f"{name} double" for name in _MOMENT_COLUMNS),
        ]
    )
    correlations = _merge_moments(
        batches.mapInPandas(_compute_batch_moments, schema), min_pairs
    )

    variable_a, variable_b = (
        F.from_json(side, df.select(*variable).schema) for side in "ab"
    )
    return correlations.select(
        F.from_json("part", df.select(*keys).schema).alias("part"),
        F.least(variable_a, variable_b).alias("a"),
        F.greatest(variable_a, variable_b).alias("b"),
        "n_pairs",
        "correlation",
    ).select("part.*", "a", "b", "n_pairs", "correlation")


def _merge_moments(moments: DataFrame, min_pairs: int) -> DataFrame:
    """Merge per-batch moments into correlations (Chan, Golub and LeVeque, 1979). Equal batch means are kept exact."""
    pooled_means = {
        f"centre_{side}": f"IF(min(mean_{side}) = max(mean_{side}), min(mean_{side}), sum(n * mean_{side}) / sum(n))"
        for side in "ab"
    }
    totals = aggregate_by(
        with_group_aggregates(moments, _PAIR_KEY, **pooled_means),
        _PAIR_KEY,
        n_pairs="bigint(sum(n))",
        squares_a="sum(squares_a + n * pow(mean_a - centre_a, 2))",
        squares_b="sum(squares_b + n * pow(mean_b - centre_b, 2))",
        products="sum(products + n * (mean_a - centre_a) * (mean_b - centre_b))",
    )
    correlation_sql = (
        "greatest(-1D, least(1D, products / sqrt(squares_a) / sqrt(squares_b)))"
    )
    return totals.where(F.col("n_pairs") >= min_pairs).selectExpr(
        *_PAIR_KEY,
        "n_pairs",
        f"IF(squares_a > 0 AND squares_b > 0, {correlation_sql}, NULL) AS correlation",
    )


def _compute_batch_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        labels, values = batch["labels"].to_numpy(), batch["values"].to_numpy()
        group_moments = [
            _compute_group_moments(key, labels[idx], values[idx])
            for key, idx in batch.groupby("part").indices.items()
        ]
        yield pd.DataFrame(
            dict(
                zip(
                    [*_PAIR_KEY, *_MOMENT_COLUMNS],
                    map(np.concatenate, zip(*group_moments)),
                )
            )
        )


def _compute_group_moments(
    group_key: str, labels: np.ndarray, values: np.ndarray
) -> list[np.ndarray]:
    """Compute the `_PAIR_KEY` and `_MOMENT_COLUMNS` arrays for one group from each observation's labels and values."""
    col_indices, variables = pd.factorize(np.concatenate(labels), sort=True)
    row_indices = np.repeat(np.arange(len(labels)), list(map(len, labels)))
    matrix = np.full((len(labels), len(variables)), np.nan)
    matrix[row_indices, col_indices] = np.concatenate(values)
    n, means, sum_squares, cross_products = _compute_matrix_moments(matrix)
    a, b = np.nonzero(np.triu(n, k=1))
    pair_keys = [np.full(len(a), group_key, dtype=object), variables[a], variables[b]]
    return [
        *pair_keys,
        n[a, b],
        means[b, a],
        means[a, b],
        sum_squares[b, a],
        sum_squares[a, b],
        cross_products[a, b],
    ]


def _compute_matrix_moments(matrix: np.ndarray) -> np.ndarray:
    """Return four square arrays of pairwise moments. Over the rows where columns i and j are both present, [i, j] holds
    the count, mean and centred sum of squares of column j, and the centred sum of cross products of the two columns.
    """
    n, means, sum_squares, cross_products = moments = np.zeros(
        (4, matrix.shape[1], matrix.shape[1])
    )
    for i, column in enumerate(matrix.T):
        rows = matrix[~np.isnan(column)]
        present = ~np.isnan(rows)
        n[i] = present.sum(axis=0)
        # Shift by the minimum so that a constant column has an exact mean and a sum of squares of exactly 0.
        col_mins = np.fmin.reduce(rows, axis=0)
        means[i] = col_mins + np.where(present, rows - col_mins, 0).sum(
            axis=0
        ) / np.maximum(n[i], 1)
        centred = np.where(present, rows - means[i], 0)
        col_i_means = rows[:, i] @ present / np.maximum(n[i], 1)
        sum_squares[i] = np.einsum("lj,lj->j", centred, centred)
        cross_products[i] = np.einsum("lj,lj->j", rows[:, [i]] - col_i_means, centred)
    return moments
