"""Run log that records one row per sync, whether it succeeds or fails."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreledger.plans.syncs import FAILED, SUCCESS
from shoreledger.sources.schemas import SYNC_RUNS
from shoreledger.sources.store import Store, Table
from shoreledger.sources.tables import read_table

logger = logging.getLogger(__name__)

# `rows_written` is a 32-bit column that is null on overflow, so each entry also stores the count as a bigint.
_RUN_LOG_SPEC = replace(
    SYNC_RUNS, columns={**SYNC_RUNS.columns, "all_rows_written": "bigint"}
)

# All syncs share the log, so runs that finish at the same time can hit a commit conflict.
_MAX_INSERT_ATTEMPTS = 3


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


@dataclass
class SyncRun:
    """A running sync. `rows_written` is incremented after each commit, so failed runs report partial progress."""

    source: str
    started_at: datetime = field(default_factory=utc_now)
    rows_written: int = 0

    @property
    def folder_name(self) -> str:
        """Output folder name that sorts chronologically and is unique to this attempt."""
        return self.started_at.strftime("run-%Y%m%dT%H%M%S.%fZ")


@contextmanager
def logged_run(store: Store, source: str) -> Iterator[SyncRun]:
    """Log the block as one run of `source`. Its errors are logged and re-raised; log write errors never propagate."""
    run = SyncRun(source)
    try:
        yield run
    except BaseException as error:
        _write_log_entry(store, run, FAILED, f"{type(error).__name__}: {error}")
        raise
    _write_log_entry(store, run, SUCCESS, None)


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the run log from a store or a folder of input tables, with `rows_written` as the full 64-bit count."""
    log_table = Store(spark, folder).table(_RUN_LOG_SPEC)
    if not log_table.version():
        return read_table(spark, folder, SYNC_RUNS).withColumn(
            "rows_written", F.col("rows_written").cast("bigint")
        )
    runs = log_table.read().withColumn(
        "rows_written", F.coalesce("all_rows_written", "rows_written")
    )
    return runs.select(*SYNC_RUNS.columns)


def _write_log_entry(
    store: Store, run: SyncRun, status: str, error_text: str | None
) -> None:
    entry = dict(
        sync_source=run.source,
        started_at=run.started_at,
        finished_at=utc_now(),
        run_status=status,
        all_rows_written=run.rows_written,
        error_text=error_text,
    )
    try:
        columns = (F.lit(value).alias(name) for name, value in entry.items())
        row = store.spark.range(0, 1, numPartitions=1).select(*columns)
        _insert_with_retry(
            store.table(_RUN_LOG_SPEC),
            row.withColumn("rows_written", F.col("all_rows_written").try_cast("int")),
        )
    except Exception:
        logger.exception("The %s run of %s could not be logged", status, run.source)


def _insert_with_retry(
    log_table: Table, entry: DataFrame, attempts_left: int = _MAX_INSERT_ATTEMPTS
) -> None:
    try:
        log_table.insert(entry)
    except FileExistsError:
        if attempts_left == 1:
            raise
        _insert_with_retry(log_table, entry, attempts_left - 1)
