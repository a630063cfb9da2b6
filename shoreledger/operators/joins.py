"""Equi-joins that handle skewed join keys."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from shoreledger.operators import bloom
from shoreledger.session import apply_defaults
from shoreledger.sources.workspace import checkpoint_eagerly, staged

# A group with more rows than this is too large for a single task.
HOT_KEY_ROW_THRESHOLD = 50_000

# Maximum number of groups whose aggregates are broadcast. Any other group has under 1 / MAX_HOT_GROUPS of the rows.
MAX_HOT_GROUPS = 10_000

# The column added by `salt_hot_groups`.
SALT_COLUMN = "_lane"

# Session config key and default for the maximum measured size of a broadcast lookup table.
LOOKUP_BYTES_SETTING = "spark.shoreledger.maxLookupBytes"
_DEFAULT_MAX_LOOKUP_BYTES = 32 << 20

# Maximum number of values in an IN filter. By default, Parquet pushdown uses only a min/max range above ten values.
MAX_IN_FILTER_VALUES = 200
_IN_FILTER_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_IN_FILTER_VALUES)
}

# Per-row overhead in a hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 48

# Lookup entries are ranked in tiers by matching rows per byte, with this many tiers per doubling of that ratio.
_TIERS_PER_DOUBLING = 8


def join_group_aggregates(
    df: DataFrame,
    agg_df: DataFrame,
    keys: Sequence[str],
    size_col: str,
    how: str = "left",
    hot_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Join each row to its group's aggregates. `how` is 'left' or 'inner'.

    `agg_df` has one row per group, with an upper bound on the group's row count in `size_col`. Aggregates of the
    largest groups are broadcast, so only the rows of the remaining groups are shuffled.
    """
    agg_df = staged(agg_df)
    hot_groups = _find_hot_groups(agg_df, keys, size_col, hot_threshold)
    if hot_groups is None:
        return skew_join(df, agg_df, keys, how)
    remaining = df.join(hot_groups, list(keys), "left_anti")
    return df.join(hot_groups, list(keys)).unionByName(
        skew_join(remaining, agg_df, keys, how)
    )


def aggregate_and_join(
    df: DataFrame,
    agg_func: Callable[[DataFrame], DataFrame],
    agg_df: DataFrame,
    keys: Sequence[str],
    size_col: str,
    hot_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Inner join `agg_func(df)`, which groups by `keys` and additional columns, to `agg_df`, scanning `df` once.

    See `join_group_aggregates` for `agg_df` and `size_col`. Without hot groups, the aggregation and the join share one
    shuffle on `keys`. Otherwise, rows are partially aggregated within each task and shuffled on the finer grouping key,
    then joined to `agg_df` with `lookup_join`.
    """
    keys, agg_df = list(keys), staged(agg_df)
    if agg_df.filter(F.col(size_col) > hot_threshold).dropna(subset=keys).isEmpty():
        return agg_func(df.dropna(subset=keys).repartition(*keys)).join(agg_df, keys)
    return lookup_join(agg_func(df), agg_df, keys, "inner")


def salt_hot_groups(
    df: DataFrame,
    agg_df: DataFrame,
    keys: Sequence[str],
    size_col: str,
    by: str,
    hot_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Split hot groups into salt buckets by hashing the column `by`, which must not be skewed within a group.

    Returns `df` and `agg_df` (see `join_group_aggregates`) with `SALT_COLUMN` as an additional key. Rows with the same
    `keys` and `by` get the same salt. A group's aggregates are replicated per salt, with `size_col` divided evenly.
    """
    keys, agg_df = list(keys), staged(agg_df)
    hot_groups = _find_hot_groups(agg_df, keys, size_col, hot_threshold)
    if hot_groups is None:
        return df.withColumn(SALT_COLUMN, F.xxhash64(*keys)), agg_df.withColumn(
            SALT_COLUMN, F.xxhash64(*keys)
        )
    salt_counts = F.broadcast(
        hot_groups.select(
            *keys, F.ceil(F.col(size_col) / hot_threshold).alias("_n_lanes")
        )
    )
    n_salts = F.coalesce("_n_lanes", F.lit(1))
    salted_key = F.xxhash64(*keys, "_lane_no").alias(SALT_COLUMN)
    salted = df.join(salt_counts, keys, "left").withColumn(
        "_lane_no", F.pmod(F.xxhash64(by), n_salts)
    )
    replicated = agg_df.join(salt_counts, keys, "left").withColumn(
        "_lane_no", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted_aggregates = replicated.withColumn(
        size_col, F.ceil(F.col(size_col) / n_salts)
    )
    return salted.select(*df.columns, salted_key), salted_aggregates.select(
        *agg_df.columns, salted_key
    )


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a table with few rows per key. Key types must match.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small, and otherwise splits skewed partitions of `df`
    across tasks. AQE skips that split when the join shares its shuffle with an aggregation on the same keys. Adding
    the key hash to the join keys forces separate shuffles, so the split is always available.
    """
    key_hash = F.xxhash64(*keys)
    left = df.withColumn("_key_hash", key_hash)
    right = lookup_df.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame that is expensive to shuffle to a table that has few rows per key and is cheap to scan twice.

    `lookup_df` is measured first and broadcast if it fits the size limit. This avoids shuffling `df`, whereas AQE
    chooses a broadcast only after the shuffle. Larger tables fall back to `skew_join`.
    """
    if (
        lookup_df.select(F.sum(_estimate_row_bytes(lookup_df))).first()[0] or 0
    ) <= _get_max_lookup_bytes(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return skew_join(df, lookup_df, keys, how)


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a `lookup_join` optimised for mostly unmatched rows. `how` is 'left', 'inner', 'left_semi' or 'left_anti'.

    If `lookup_df` exceeds the broadcast limit, a Bloom filter that fits is broadcast instead. Only rows that pass the
    filter are shuffled, and the join resolves false positives. 'left' and 'left_anti' scan `df` again for the rest.
    With over four keys per byte of the limit, the filter would not be selective enough, so all rows are shuffled.
    """
    n_keys, n_bytes = lookup_df.select(
        F.count("*"), F.sum(_estimate_row_bytes(lookup_df))
    ).first()
    if (n_bytes or 0) <= _get_max_lookup_bytes(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    n_blocks = bloom.required_blocks(n_keys, _get_max_lookup_bytes(lookup_df))
    if not n_blocks:
        return skew_join(df, lookup_df, keys, how)

    candidates, unmatched = bloom.split_by_bloom_filter(
        df, lookup_df, keys, n_keys, n_blocks
    )
    # Spark would push a semi or anti join, along with its shuffle, below the Bloom filter.
    if how == "left_semi":
        return skew_join(candidates, lookup_df.select(*keys).distinct(), keys, "inner")
    if how == "left_anti":
        flagged = skew_join(
            candidates, lookup_df.select(*keys, F.lit(True).alias("_is_listed")), keys
        )
        return (
            flagged.filter("_is_listed IS NULL")
            .drop("_is_listed")
            .unionByName(unmatched)
        )
    joined = skew_join(candidates, lookup_df, keys, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def partial_broadcast_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], size_col: str
) -> DataFrame:
    """Left join to a lookup table with one row per key, whose `size_col` holds that key's row count in `df`.

    If `lookup_df` exceeds the broadcast limit, the entries with the most matching rows per byte are still broadcast,
    up to the limit. `df` is then scanned twice, and only rows with the remaining keys are shuffled.
    """
    tier = F.floor(
        _TIERS_PER_DOUBLING
        * F.log2(F.greatest(size_col, F.lit(1)) / _estimate_row_bytes(lookup_df))
    )
    tier_sizes = sorted(
        lookup_df.groupBy(tier).agg(F.sum(_estimate_row_bytes(lookup_df))).collect(),
        reverse=True,
    )
    max_bytes = _get_max_lookup_bytes(lookup_df)
    n_broadcast_tiers = sum(
        total <= max_bytes for total in accumulate(n_bytes for _, n_bytes in tier_sizes)
    )
    if n_broadcast_tiers == len(tier_sizes):
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    if not n_broadcast_tiers:
        return skew_join(df, lookup_df, keys)

    is_hot = tier > tier_sizes[n_broadcast_tiers][0]
    hot_entries = lookup_df.filter(is_hot)
    remaining = df.join(F.broadcast(hot_entries.select(*keys)), list(keys), "left_anti")
    return df.join(F.broadcast(hot_entries), list(keys)).unionByName(
        skew_join(remaining, lookup_df.filter(~is_hot), keys)
    )


def filter_new_rows(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in `stored`.

    Stored keys are first semi-joined to the incoming keys, so a small batch scans a large table without shuffling it.
    `incoming` is scanned twice.
    """
    existing_keys = skew_join(
        stored.select(*keys), incoming.select(*keys).distinct(), keys, "left_semi"
    ).distinct()
    return skew_join(incoming, existing_keys, keys, "left_anti")


def prune_stored_rows(stored: DataFrame, incoming: DataFrame, column: str) -> DataFrame:
    """Prune `stored` with a pushdown filter that keeps all rows whose `column` value appears in `incoming`.

    Uses an IN filter for a few values and a min/max range otherwise, so the result may include non-matching rows.
    """
    values = incoming.select(column).dropna()
    filter_values = [row[0] for row in values.take(MAX_IN_FILTER_VALUES + 1)]
    if len(filter_values) <= MAX_IN_FILTER_VALUES:
        apply_defaults(stored.sparkSession, _IN_FILTER_SETTINGS)
        return stored.filter(F.col(column).isin(filter_values))
    return stored.filter(
        F.col(column).between(*values.select(F.min(column), F.max(column)).first())
    )


def _get_max_lookup_bytes(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(LOOKUP_BYTES_SETTING, str(_DEFAULT_MAX_LOOKUP_BYTES))
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes when broadcast."""
    return sum(
        (_estimate_value_bytes(df[field.name], field.dataType) for field in df.schema),
        _ROW_OVERHEAD_BYTES,
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size in bytes of a value within a row."""
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(16).cast("long"),
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            F.lit(16).cast("long"),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, F.lit(0)) + 8
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 8
    return F.lit(8).cast("long")


def _find_hot_groups(
    agg_df: DataFrame, keys: Sequence[str], size_col: str, hot_threshold: int
) -> DataFrame | None:
    """Return the aggregates of the largest hot groups, capped for broadcast, or None if no group exceeds the threshold."""
    hot_groups = agg_df.filter(F.col(size_col) > hot_threshold).dropna(
        subset=list(keys)
    )
    if hot_groups.isEmpty():
        return None
    return F.broadcast(
        checkpoint_eagerly(hot_groups.orderBy(F.desc(size_col)).limit(MAX_HOT_GROUPS))
    )
