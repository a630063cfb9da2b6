"""Aggregation of a sample's replicates into one clean reading.

Each sample is reduced to a few fixed-size, mergeable partial aggregates. These are shared by the batch, incremental
and streaming jobs, and memory use per sample stays constant even with millions of replicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreledger.functions.parsing import parse_dmy_date
from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import (
    HOT_KEY_ROW_THRESHOLD,
    SALT_COLUMN,
    aggregate_and_join,
    salt_hot_groups,
    join_group_aggregates,
    bloom_filter_join,
)
from shoreledger.plans.readings import EXPORT_ORDER, HAS_SAMPLE_KEY, SAMPLE_KEY, typed
from shoreledger.plans.stations import STATION_KEY
from shoreledger.settings import CleaningRules
from shoreledger.sources.workspace import staged

# Sentinel unit for a sample whose replicates have different units.
UNIT_CONFLICT = "CONFLICT"

CLEAN_COLUMNS = (
    *SAMPLE_KEY,
    "measured",
    "unit",
    "n_source_rows",
    "value_range",
    "place_name",
    "name_flag",
    "lat",
    "lon",
    "coord_source",
    "sample_year",
    "semester",
    "laboratory",
    "criterion",
)

_PASSTHROUGH_COLUMNS = ("sample_year", "semester", "laboratory", "criterion")

# The SQL function used to merge each partial aggregate.
_MERGE_FUNCTIONS = {
    "n_source_rows": "sum",
    "n_values": "sum",
    "value_sum": "sum",
    "least_value": "min",
    "greatest_value": "max",
    "least_unit": "min",
    "greatest_unit": "max",
    "first_result": "min",
    "last_result": "max",
}
PARTIAL_AGGREGATE_COLUMNS = tuple(_MERGE_FUNCTIONS)


def compute_partial_aggregates(
    readings: DataFrame,
    order_cols: Sequence[str] = EXPORT_ORDER,
    rules: CleaningRules = CleaningRules(),
    keys: Sequence[str] = SAMPLE_KEY,
) -> DataFrame:
    """Compute partial aggregates per sample from typed readings, excluding those with an incomplete sample key.

    `keys` is the sample key plus any columns that are functionally dependent on it.
    """
    with_date = readings.withColumn(
        "sample_date", _prevent_filter_pushdown(F.col("sample_date"))
    )
    filtered = with_date.filter(
        HAS_SAMPLE_KEY + (" AND measured IS NOT NULL" if rules.drop_unparsed else "")
    )
    return aggregate_by(
        filtered,
        keys,
        n_source_rows="count(*)",
        n_values="count(measured)",
        value_sum="sum(measured)",
        least_value="min(measured)",
        greatest_value="max(measured)",
        # A null unit counts as a distinct unit. Typed strings are never empty, so '' is a safe sentinel for it.
        least_unit="min(coalesce(unit, ''))",
        greatest_unit="max(coalesce(unit, ''))",
        first_result=f"min(struct({', '.join([*order_cols, *_PASSTHROUGH_COLUMNS])}))",
        last_result=f"max(struct({', '.join(order_cols)}, measured))",
    )


def merge_partial_aggregates(partials: DataFrame, **agg_exprs: str) -> DataFrame:
    """Merge partial aggregates from several deliveries into one row per sample, adding any extra SQL aggregates."""
    return aggregate_by(
        partials,
        SAMPLE_KEY,
        **{name: f"{func}({name})" for name, func in _MERGE_FUNCTIONS.items()},
        **agg_exprs,
    )


def finalize_samples(
    partials: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Add each sample's value, unit, range, first-result attributes and `has_mixed_units` to its partial aggregates."""
    measured_sql = (
        "mean_measured" if rules.replicates == "mean" else "last_result.measured"
    )
    if rules.blank_mixed_units:
        measured_sql = f"IF(has_mixed_units, NULL, {measured_sql})"
    return partials.selectExpr(
        "*",
        "try_divide(value_sum, n_values) AS mean_measured",
        "least_unit <> greatest_unit AS has_mixed_units",
    ).selectExpr(
        "*",
        f"{measured_sql} AS measured",
        f"IF(has_mixed_units, '{UNIT_CONFLICT}', nullif(least_unit, '')) AS unit",
        "IF(n_source_rows = 1, 0D, greatest_value - least_value) AS value_range",
        *(f"first_result.{name}" for name in _PASSTHROUGH_COLUMNS),
    )


def build_clean_samples(
    readings: DataFrame,
    station_metadata: DataFrame,
    order_cols: Sequence[str] = EXPORT_ORDER,
    rules: CleaningRules = CleaningRules(),
    largest_visit: int | None = None,
) -> DataFrame:
    """Aggregate typed readings into samples (see `finalize_samples`) and join their station metadata.

    `largest_visit` is the maximum number of readings for one station on one day. If it is known to be small, hot
    stations are salted by date across many tasks, so even they need only one shuffle and one sort.
    """
    join_keys = list(STATION_KEY)
    if largest_visit is not None and largest_visit <= HOT_KEY_ROW_THRESHOLD:
        with_date = readings.withColumn(
            "sample_date", _prevent_filter_pushdown(F.col("sample_date"))
        )
        readings, station_metadata = salt_hot_groups(
            with_date, station_metadata, join_keys, "n_readings", by="sample_date"
        )
        join_keys = [SALT_COLUMN, *join_keys]
    sample_key = [*join_keys, *(name for name in SAMPLE_KEY if name not in join_keys)]

    def aggregate_replicates(df: DataFrame) -> DataFrame:
        return finalize_samples(
            compute_partial_aggregates(df, order_cols, rules, sample_key), rules
        )

    return aggregate_and_join(
        readings, aggregate_replicates, station_metadata, join_keys, "n_readings"
    ).drop("n_readings", SALT_COLUMN)


def with_station_metadata(samples: DataFrame, station_metadata: DataFrame) -> DataFrame:
    """Join station metadata onto each sample."""
    return join_group_aggregates(
        samples, station_metadata, STATION_KEY, "n_readings"
    ).drop("n_readings")


def find_mixed_unit_samples(readings: DataFrame) -> DataFrame:
    """Find mixed-unit samples in typed readings, with `n_units` and `n_source_rows`. Using counts avoids a sort."""
    unit_counts = aggregate_by(
        readings.filter(HAS_SAMPLE_KEY), [*SAMPLE_KEY, "unit"], n_rows="count(*)"
    )
    return aggregate_by(
        unit_counts, SAMPLE_KEY, n_units="count(*)", n_source_rows="sum(n_rows)"
    ).filter("n_units > 1")


def get_sample_results(raw: DataFrame, samples: DataFrame) -> DataFrame:
    """Return all typed results for a small set of samples, with each sample's non-key columns appended."""
    # The join is highly selective, so parse only the date before it. Labels holding a missing-value marker never match.
    with_date = raw.withColumn(
        "sample_date", _prevent_filter_pushdown(parse_dmy_date(F.col("date_text")))
    )
    non_key_cols = [name for name in samples.columns if name not in SAMPLE_KEY]
    return typed(
        bloom_filter_join(with_date, staged(samples), SAMPLE_KEY, "inner")
    ).select(*typed(raw).columns, *non_key_cols)


def _prevent_filter_pushdown(column: Column) -> Column:
    """Wrap a column in a no-op explode so that Spark does not evaluate it again in a pushed-down filter."""
    return F.explode(F.array(column))
