"""Queries on the sync run log."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shoreledger.jobs.run_log import read_run_log
from shoreledger.plans import syncs

# End of the reporting period. A fixed timestamp keeps the report reproducible; live checks pass the current time.
PERIOD_END = datetime(2026, 7, 1, tzinfo=timezone.utc)


def sync_freshness(
    spark: SparkSession, tables: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Return each source's last successful sync, its failure count since then, and whether it is stale."""
    return _cast_counts_to_int(
        syncs.compute_freshness(read_run_log(spark, tables), as_of), "last_rows_written"
    )


def sync_failure_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find each source's outages (consecutive failed runs) and their time to recovery."""
    return syncs.find_failure_streaks(read_run_log(spark, tables))


def sync_silent_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find syncs that reported success but wrote far fewer rows than usual."""
    return _cast_counts_to_int(
        syncs.detect_volume_drops(read_run_log(spark, tables)),
        "rows_written",
        "usual_rows",
    )


def _cast_counts_to_int(df: DataFrame, *count_columns: str) -> DataFrame:
    """Cast counts to the run log's 32-bit type, or null on overflow. Upstream checks use the full values."""
    return df.withColumns({name: df[name].try_cast("int") for name in count_columns})
