"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import (
    HOT_KEY_ROW_THRESHOLD,
    lookup_join,
    partial_broadcast_join,
)
from shoreledger.sources.workspace import staged

_HASH_RANGE = 2**62

# Candidate hash thresholds, as multiples of the sampling fraction. Large groups need only the first.
_OVERSAMPLING_FACTORS = (1.02, 1.1, 1.25, 1.5, 2, 4)


def stratified_sample(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    one_in: int,
    seed: int,
    rows_per_bucket: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Sample one in `one_in` rows per group, rounded up, and add `draw_no` (1-based) and the group size `n_in_group`.

    The unique `id_col` is hashed with the seed and the lowest hashes are selected, so the result is independent of row
    order and partitioning. A counting pass finds a hash threshold that retains enough rows per group, and rows above it
    are filtered out before sorting. The rest are sorted in buckets of about `rows_per_bucket` rows, which spreads a
    large group across tasks.
    """
    hashed = df.selectExpr(
        "*", f"shiftrightunsigned(xxhash64({id_col}, {seed}L), 2) AS _ticket"
    )
    thresholds = staged(_compute_sampling_thresholds(hashed, keys, one_in))
    below_threshold = partial_broadcast_join(
        hashed, thresholds, keys, "n_in_group"
    ).filter("_ticket < _cut")
    bucket_width = f"{_HASH_RANGE}L DIV (n_in_group DIV {rows_per_bucket} + 1)"
    candidates = below_threshold.selectExpr(
        "*", f"_ticket DIV ({bucket_width}) AS _slice"
    )

    bucket_key = [*keys, "_slice"]
    offset = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slice")) - F.col(
        "_size"
    )
    bucket_sizes = aggregate_by(
        candidates.filter(f"n_in_group >= {rows_per_bucket}"),
        bucket_key,
        _size="count(*)",
    )
    offsets = staged(bucket_sizes.select(*bucket_key, offset.alias("_before")))
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_key).orderBy("_ticket", id_col)
    )
    numbered = lookup_join(candidates, offsets, bucket_key).withColumn(
        "draw_no", F.expr("nvl(_before, 0)") + rank_in_bucket
    )
    return numbered.filter("draw_no <= _n_draws").select(
        *df.columns, "draw_no", "n_in_group"
    )


def _compute_sampling_thresholds(
    hashed: DataFrame, keys: Sequence[str], one_in: int
) -> DataFrame:
    """Return each group's size, sample size and lowest sufficient hash threshold. The last threshold keeps all rows."""
    sample_size = f"(count(*) + {one_in - 1}) DIV {one_in}"
    thresholds = [
        *(
            int(_HASH_RANGE * factor / one_in)
            for factor in _OVERSAMPLING_FACTORS
            if factor < one_in
        ),
        _HASH_RANGE,
    ]
    when_clauses = " ".join(
        f"WHEN count_if(_ticket < {threshold}L) >= {sample_size} THEN {threshold}L"
        for threshold in thresholds
    )
    return aggregate_by(
        hashed,
        keys,
        n_in_group="count(*)",
        _n_draws=sample_size,
        _cut=f"CASE {when_clauses} END",
    )
