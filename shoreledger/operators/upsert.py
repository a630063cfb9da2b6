"""Upsert incoming rows into stored rows by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative tolerance. Sums of doubles vary by about this much with summation order, which should not trigger a rewrite.
_FLOAT_TOLERANCE = 1e-13


def prepare_upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    insert_defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each incoming row merged with its stored match, with an `outcome` of 'inserted' or 'updated'.

    `is_news` flags new or changed rows. On a match every incoming column overwrites the stored value, even with null,
    and the other columns are preserved.

    Args:
        incoming: at most one row per key, with any subset of the stored columns.
        insert_defaults: values for columns missing from inserted rows; other missing columns are null.
    """
    value_types = {
        name: data_type for name, data_type in stored.dtypes if name not in key
    }
    joined = incoming.join(
        stored.select(*key, F.struct(*value_types).alias("_stored")), list(key), "left"
    )
    all_unchanged = " AND ".join(
        _is_unchanged(name, value_types[name])
        for name in value_types
        if name in incoming.columns
    )
    merged = joined.selectExpr(
        *(
            name if name in incoming.columns else f"_stored.{name}"
            for name in stored.columns
        ),
        "IF(_stored IS NULL, 'inserted', 'updated') AS outcome",
        f"_stored IS NULL OR ({all_unchanged}) IS NOT TRUE AS is_news",
    )
    is_inserted = F.col("outcome") == "inserted"
    return merged.withColumns(
        {
            name: F.when(is_inserted, value).otherwise(F.col(name))
            for name, value in (insert_defaults or {}).items()
        }
    )


def with_upsert_outcome(
    stored: DataFrame, merged: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add each stored row's `outcome` from the `prepare_upsert` result, defaulting to 'kept' for unmatched rows."""
    outcome = F.coalesce("outcome", F.lit("kept")).alias("outcome")
    return stored.join(merged.select(*key, "outcome"), list(key), "left").select(
        *stored.columns, outcome
    )


def _is_unchanged(name: str, data_type: str) -> str:
    is_close = (
        f"abs({name} - _stored.{name}) < {_FLOAT_TOLERANCE} * abs({name})"
        if data_type == "double"
        else "false"
    )
    return f"({name} <=> _stored.{name} OR {is_close})"
