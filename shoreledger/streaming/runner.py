"""Structured Streaming helpers for file sources, idempotent micro-batch commits and backfills."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoreledger.session import (
    SCAN_SETTINGS,
    STREAM_SETTINGS,
    apply_defaults,
    shuffles_sized_for,
)
from shoreledger.sources.files import Folder
from shoreledger.sources.schemas import TableSpec
from shoreledger.sources.store import Store

# Keyword arguments for `DataStreamWriter.trigger`. The default processes all available data and then stops.
Trigger = Mapping[str, Any]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Starts the queries that write a stream to a store.
StreamingJob = Callable[[DataFrame, Store], Sequence[StreamingQuery]]

# Name of the high-water mark that tracks how many micro-batches a table has committed.
BATCHES = "batches"


def read_parquet_stream(
    spark: SparkSession, path: str, spec: TableSpec, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from `path` using the table's declared schema.

    If `max_files` is set, a backlog is processed in micro-batches of that many files, oldest first.
    """
    rate_limit_options = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    return (
        spark.readStream.schema(spec.ddl)
        .options(recursiveFileLookup=True, **rate_limit_options)
        .parquet(path)
    )


def for_each_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch's new or updated rows and 1-based batch number.

    After a crash, Spark replays the last batch with the same number.
    """
    apply_defaults(store.spark, SCAN_SETTINGS | STREAM_SETTINGS)
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1))
        .option("checkpointLocation", store.stream_folder(name))
        .trigger(**trigger)
        .start()
    )


def start_aggregate_upsert(
    aggregate_df: DataFrame, store: Store, spec: TableSpec, trigger: Trigger
) -> StreamingQuery:
    """Start upserting the changed keys of a streaming aggregate into a stored table.

    Rows hold totals rather than increments, so batch replays are idempotent.
    """
    table = store.table(spec)
    return for_each_batch(
        aggregate_df.select(*spec.columns),
        store,
        spec.name,
        lambda df, n: table.patch(df, {BATCHES: n}),
        trigger,
    )


def backfill(
    history: DataFrame,
    spec: TableSpec,
    arrival_order: Column,
    job: StreamingJob,
    store: Store,
    work_dir: str,
    n_batches: int = 3,
) -> None:
    """Replay a table through a streaming job in roughly equal batches, by numeric `arrival_order` with nulls last.

    Batches are written one at a time to `inbox` under `work_dir`, which must be new. The job starts for each batch and
    stops once caught up, as it would under a scheduler. Restarting it on the same inbox resumes with any new files.
    The first batch permanently fixes a stream's state partition count, so shuffle partitions are sized to the batches.
    """
    root = Folder(store.spark, work_dir)
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    bounds, n_rows = history.agg(
        F.percentile_approx(arrival_order, quantiles), F.count("*")
    ).first()
    batch_col = sum(
        (
            F.coalesce(arrival_order > bound, F.lit(True)).cast("int")
            for bound in (bounds or [])[:-1]
        ),
        F.lit(0),
    )

    stream = read_parquet_stream(store.spark, root.make_folder("inbox"), spec)
    for batch_index in range(n_batches):
        # Write each batch separately: a single write partitioned by batch would make every task sort all of its input.
        batch_dir = f"batch={batch_index}"
        batch_df = history.filter(batch_col == batch_index)
        if not batch_df.isEmpty():
            batch_df.write.parquet(root / f"waiting/{batch_dir}")
            root.rename(f"waiting/{batch_dir}", f"inbox/{batch_dir}")
            with shuffles_sized_for(store.spark, n_rows // n_batches):
                await_all(job(stream, store))


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
