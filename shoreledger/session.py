"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Pages and exports compress 20x and are expensive to parse, so even a file of a few megabytes is worth splitting.
# Readings take about 10 bytes each on disk, so sorting a split of Spark's default size would need gigabytes of memory.
SCAN_SETTINGS = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.files.maxPartitionBytes": "16m",
}

# Number of rows a task can sort in a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000

# The streams accept arbitrarily late data, so their state never expires and must be able to grow beyond the heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Keep the off-heap write buffer small: each state partition has its own, and large state has many partitions.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Jobs run many queries and streams repeat them, so these three settings reduce per-query startup overhead.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "shoreledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. Master, memory and shuffle partitions are left to the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply `settings` to a running session without overriding values that are already configured."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of shuffle partitions needed for `n_rows`, using the configured count as a minimum."""
    return max(get_shuffle_partitions(spark), -(-n_rows // ROWS_PER_TASK))


@contextmanager
def shuffles_sized_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Use `estimate_partition_count` to size shuffles for actions and new streams started inside the block."""
    previous_partitions = get_shuffle_partitions(spark)
    spark.conf.set(
        "spark.sql.shuffle.partitions", estimate_partition_count(spark, n_rows)
    )
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous_partitions)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small writes use cores that large ones leave idle. All actions finish before the first error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
