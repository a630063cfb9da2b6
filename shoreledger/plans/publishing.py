"""Prepare clean readings for the public store: select and batch rows, detect key collisions, and preview changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreledger.operators.groups import last_by, aggregate_by
from shoreledger.operators.ordering import with_global_row_number
from shoreledger.plans.readings import HAS_SAMPLE_KEY, SAMPLE_KEY
from shoreledger.settings import PublishScope
from shoreledger.sources.schemas import PUBLISHED_READINGS

STORE_KEY = PUBLISHED_READINGS.key

# The columns that a sync sends; the store adds the id and the time of the first insert.
PUBLISHED_COLUMNS = tuple(
    name
    for name in PUBLISHED_READINGS.columns
    if name not in ("reading_id", "synced_at")
)

BATCH_ROWS = 500

# Two doubles are treated as equal if they differ by at most this fraction of the larger magnitude.
RELATIVE_TOLERANCE = 1e-9


def select_rows_to_publish(
    clean_readings: DataFrame, scope: PublishScope = PublishScope()
) -> DataFrame:
    """Filter clean readings to the published water bodies and cast them to the store's schema."""
    return clean_readings.filter(scope.holds_body()).selectExpr(
        *(
            f"CAST({name} AS {PUBLISHED_READINGS.columns[name]}) AS {name}"
            for name in PUBLISHED_COLUMNS
        )
    )


def deduplicate_by_store_key(readings: DataFrame) -> DataFrame:
    """Deduplicate on the store key, which excludes matrix, keeping the row whose matrix sorts last."""
    return last_by(readings, STORE_KEY, ["matrix"])


def find_key_collisions(
    readings: DataFrame, scope: PublishScope = PublishScope()
) -> DataFrame:
    """Return the store keys shared by typed readings of different matrices, and the matrix an upsert would keep."""
    key_stats = aggregate_by(
        readings.filter(HAS_SAMPLE_KEY),
        STORE_KEY,
        matrices="sort_array(collect_set(matrix))",
        winner="max(matrix)",
        n_source_rows="count(*)",
    )
    return key_stats.filter("size(matrices) > 1").withColumn(
        "is_published", scope.holds_body()
    )


def build_request_batches(
    readings: DataFrame, batch_size: int = BATCH_ROWS
) -> DataFrame:
    """Split readings into batches in key order, each with a `body` (a JSON array of records) and control totals."""
    key_text = f"concat_ws('|', {', '.join(SAMPLE_KEY)})"
    numbered = with_global_row_number(readings, SAMPLE_KEY, "position").selectExpr(
        "*", f"(position - 1) DIV {batch_size} + 1 AS batch_no"
    )
    sorted_records = f"sort_array(collect_list(struct(position, struct({', '.join(PUBLISHED_COLUMNS)}) AS record))).record"
    return aggregate_by(
        numbered.repartitionByRange("batch_no"),
        ["batch_no"],
        n_rows="int(count(*))",
        n_measured="int(count(measured))",
        n_source_rows="sum(n_source_rows)",
        first_key=f"min_by({key_text}, position)",
        last_key=f"max_by({key_text}, position)",
        body=f"to_json({sorted_records}, map('ignoreNullFields', 'false'))",
    ).sortWithinPartitions("batch_no")


def preview_changes(
    incoming: DataFrame, stored: DataFrame, scope: PublishScope = PublishScope()
) -> DataFrame:
    """Diff the rows to publish against the store, labelling changed keys 'new', 'revised' or 'withdrawn' (store only)."""
    value_cols = [name for name in PUBLISHED_COLUMNS if name not in STORE_KEY]
    old = stored.filter(scope.holds_body()).select(
        *STORE_KEY, F.struct(*value_cols).alias("old")
    )
    new = deduplicate_by_store_key(incoming).select(
        *STORE_KEY, F.struct(*value_cols).alias("new")
    )
    changed_cols_sql = ", ".join(
        f"IF({_is_unchanged(name)}, NULL, '{name}')" for name in value_cols
    )
    diff = old.join(new, list(STORE_KEY), "full_outer").selectExpr(
        *STORE_KEY,
        "CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'withdrawn' ELSE 'revised' END AS outcome",
        f"IF(old IS NULL OR new IS NULL, array(), array_compact(array({changed_cols_sql}))) AS changed_columns",
        "old.measured AS old_measured",
        "new.measured AS new_measured",
    )
    return diff.filter("outcome <> 'revised' OR size(changed_columns) > 0")


def _is_unchanged(name: str) -> str:
    is_equal = f"old.{name} <=> new.{name}"
    if PUBLISHED_READINGS.columns[name] != "double":
        return is_equal
    relative_diff = f"try_divide(abs(old.{name} - new.{name}), greatest(abs(old.{name}), abs(new.{name})))"
    return f"{is_equal} OR {relative_diff} <= {RELATIVE_TOLERANCE}"
