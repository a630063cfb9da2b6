"""Row numbering, lagged values and run detection (gaps and islands) for groups of any size.

A window function sorts each group in a single task. These operators instead number rows with one range-partitioned
sort, which spreads large groups across tasks, and apply windows only to chunks of consecutive rows. `order_by` must be
unique within each group.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoreledger.operators.groups import aggregate_by
from shoreledger.session import get_shuffle_partitions
from shoreledger.sources.workspace import checkpoint_eagerly

# Chunks are sized so that each task gets several, and are capped at this many rows.
MAX_CHUNK_ROWS = 250_000
_CHUNKS_PER_TASK = 8

# `monotonically_increasing_id` stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number ordered by `order_by`. Only per-partition counts are collected to the driver."""
    return _number_and_count_rows(df, order_by, output_col)[0]


def with_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    lookback: int = 1,
    max_chunk_rows: int = MAX_CHUNK_ROWS,
) -> DataFrame:
    """Add an array of `value` from up to `lookback` preceding rows in the group, oldest first, omitting nulls."""
    return _collect_preceding_values(
        df, keys, order_by, value, output_col, lookback, max_chunk_rows
    ).drop("_position", "_chunk")


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_col: str,
    max_chunk_rows: int = MAX_CHUNK_ROWS,
) -> DataFrame:
    """Return one row per run of consecutive rows in a group with the same `state_col`, using null-safe equality.

    The result contains `keys`, which must be non-null, `stretch_no` (the 1-based run number in the group), `n_rows`,
    and the structs `first`, `last` and `next`. These hold the non-key columns of the run's first and last rows and of
    the first row of the next run, if any.
    """
    value_cols_sql = ", ".join(name for name in df.columns if name not in keys)
    chunk_keys = [*keys, "_chunk"]
    lagged = _collect_preceding_values(
        df, keys, order_by, F.struct(state_col), "_before", 1, max_chunk_rows
    )
    is_run_start = F.expr(f"int(NOT get(_before, 0) <=> struct({state_col}))")
    # Rows that continue the previous chunk's last run have a run-start count of 0, so they keep that run's number.
    with_start_counts = lagged.withColumn(
        "_opened",
        F.sum(is_run_start).over(Window.partitionBy(*chunk_keys).orderBy("_position")),
    )
    partial_runs = aggregate_by(
        with_start_counts.selectExpr(
            *chunk_keys, "_opened", "_position", f"struct({value_cols_sql}) AS _row"
        ),
        [*chunk_keys, "_opened"],
        first="min_by(_row, _position)",
        last="max_by(_row, _position)",
        n_rows="count(*)",
    )
    starts_per_chunk = aggregate_by(partial_runs, chunk_keys, _openings="max(_opened)")
    run_offset = F.sum("_openings").over(
        Window.partitionBy(*keys).orderBy("_chunk")
    ) - F.col("_openings")
    with_offsets = partial_runs.join(
        starts_per_chunk.select(*chunk_keys, run_offset.alias("_earlier")), chunk_keys
    )
    # Emit each partial run twice: once for its own run, and once to supply `next` for the previous run.
    exploded = with_offsets.selectExpr(
        "*",
        "inline(array((_earlier + _opened, true), (_earlier + _opened - 1, false))) AS (stretch_no, _own)",
    )
    return aggregate_by(
        exploded.filter("stretch_no > 0"),
        [*keys, "stretch_no"],
        n_rows="sum(n_rows) FILTER (WHERE _own)",
        first="min_by(first, _chunk) FILTER (WHERE _own)",
        last="max_by(last, _chunk) FILTER (WHERE _own)",
        next="min_by(first, _chunk) FILTER (WHERE NOT _own)",
    )


def _number_and_count_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Return `df` with a global row number column, and the total row count."""
    sorted_df = checkpoint_eagerly(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {_ROW_OFFSET_MASK} AS _place",
        )
    )
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    row_number = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + _place"
    )
    return sorted_df.withColumn(output_col, row_number).drop("_range", "_place"), sum(
        partition_sizes.values()
    )


def _collect_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    lookback: int,
    max_chunk_rows: int,
) -> DataFrame:
    numbered, n_rows = _number_and_count_rows(df, [*keys, *order_by], "_position")
    chunk_rows = min(
        max_chunk_rows,
        lookback
        + n_rows // (_CHUNKS_PER_TASK * get_shuffle_partitions(df.sparkSession)),
    )
    chunk_id_sql = f"_position DIV {chunk_rows}"
    # Replicate the last `lookback` rows of each chunk into the next, then drop the copies after evaluating the window.
    with_overlap = numbered.selectExpr(
        "*",
        f"explode(sequence({chunk_id_sql}, (_position + {lookback}) DIV {chunk_rows})) AS _chunk",
    )
    lookback_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy("_position")
        .rowsBetween(-lookback, -1)
    )
    return with_overlap.withColumn(
        output_col, F.collect_list(value).over(lookback_window)
    ).filter(f"_chunk = {chunk_id_sql}")
