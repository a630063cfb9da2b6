"""Monitor sync health from the run log, to catch failures before the dashboard goes stale."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreledger.functions.times import to_micros, micros_between
from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import skew_join
from shoreledger.operators.ordering import find_consecutive_runs, with_preceding_values

SUCCESS, FAILED = "success", "failed"

# Readings sync monthly and all other sources weekly, each with a one-day grace period.
MONTHLY_SOURCE_PREFIX = "readings"
MONTHLY_ALLOWANCE = timedelta(days=32)
WEEKLY_ALLOWANCE = timedelta(days=8)

# Number of preceding runs whose median row count is the baseline. Must be odd.
BASELINE_RUNS = 5

_HAS_OUTCOME = f"sync_source IS NOT NULL AND run_status IN ('{SUCCESS}', '{FAILED}')"


def compute_freshness(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Return each source's last success, its failure count since then, and whether it is stale at `as_of`."""
    finished = runs.dropna(subset=["sync_source", "finished_at"])
    source_stats = aggregate_by(
        finished,
        ["sync_source"],
        n_runs="count(*)",
        success=f"max(struct(finished_at, run_id, rows_written)) FILTER (WHERE run_status = '{SUCCESS}')",
    ).selectExpr(
        "sync_source",
        "n_runs",
        "success.finished_at AS last_success_at",
        "success.rows_written AS last_rows_written",
    )
    failures = skew_join(
        finished.filter(f"run_status = '{FAILED}'"), source_stats, ["sync_source"]
    )
    failures_since_success = aggregate_by(
        failures.filter("last_success_at IS NULL OR finished_at > last_success_at"),
        ["sync_source"],
        failures_since="count(*)",
        last_error="max_by(error_text, (finished_at, run_id))",
    )
    is_monthly = F.col("sync_source").startswith(MONTHLY_SOURCE_PREFIX)
    max_age_micros = F.when(is_monthly, to_micros(MONTHLY_ALLOWANCE)).otherwise(
        to_micros(WEEKLY_ALLOWANCE)
    )
    is_stale = F.coalesce(
        micros_between("last_success_at", F.lit(as_of)) > max_age_micros, F.lit(True)
    )
    summary = source_stats.join(failures_since_success, "sync_source", "left").fillna(
        0, ["failures_since"]
    )
    return summary.withColumn("is_stale", is_stale)


def find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Find each source's streaks of consecutive failed runs, with the time to recovery if a success followed."""
    started = runs.filter(_HAS_OUTCOME).dropna(subset="started_at")
    streaks = find_consecutive_runs(
        started.select(
            "sync_source", "started_at", "run_id", "run_status", "error_text"
        ),
        ["sync_source"],
        ["started_at", "run_id"],
        "run_status",
    )
    return streaks.filter(f"first.run_status = '{FAILED}'").selectExpr(
        "first.run_id AS first_run_id",
        "sync_source",
        "first.started_at AS began_at",
        "n_rows AS n_failures",
        "first.error_text AS first_error",
        "next.started_at AS recovered_at",
        "(unix_micros(next.started_at) - unix_micros(first.started_at)) DIV 1000000 AS outage_seconds",
    )


def detect_volume_drops(runs: DataFrame) -> DataFrame:
    """Find successful runs that wrote under half their source's baseline row count, e.g. after a page layout change."""
    columns = ["run_id", "sync_source", "started_at", "rows_written"]
    successes = runs.filter(f"run_status = '{SUCCESS}'").select(*columns).dropna()
    with_history = with_preceding_values(
        successes,
        ["sync_source"],
        ["started_at", "run_id"],
        F.col("rows_written"),
        "before",
        BASELINE_RUNS,
    )
    with_baseline = with_history.filter(f"size(before) = {BASELINE_RUNS}").selectExpr(
        *columns, f"get(sort_array(before), {BASELINE_RUNS // 2}) AS usual_rows"
    )
    return with_baseline.filter("rows_written < usual_rows / 2").selectExpr(
        "*", "IF(rows_written = 0, 'empty', 'shrunk') AS symptom"
    )


def detect_outages(runs: DataFrame, source_health: DataFrame) -> DataFrame:
    """Detect outages that newly logged runs start, continue or end, evaluated in `run_id` order.

    `source_health` holds each source's `open_failures` from earlier runs. Each outage has its cumulative `n_failures`,
    the run that `began` it (null if in an earlier batch), and the run that `ended` it (null if ongoing).
    """
    new_runs = runs.filter(_HAS_OUTCOME).select(
        "sync_source", "run_id", "run_status", "finished_at", "error_text"
    )
    # Represent each open outage as one synthetic failed run carrying its failure count. Its null id sorts first.
    open_outages = source_health.filter("open_failures > 0").selectExpr(
        "sync_source", "open_failures", f"'{FAILED}' AS run_status"
    )
    streaks = find_consecutive_runs(
        new_runs.unionByName(open_outages, allowMissingColumns=True),
        ["sync_source"],
        ["run_id"],
        "run_status",
    )
    return streaks.filter(f"first.run_status = '{FAILED}'").selectExpr(
        "sync_source",
        "n_rows - 1 + coalesce(first.open_failures, 1) AS n_failures",
        "IF(first.run_id IS NULL, NULL, first) AS began",
        "next AS ended",
    )


def build_alerts(source_outages: DataFrame) -> DataFrame:
    """Build alerts from `detect_outages`: 'down' for each outage that began and 'recovered' for each that ended."""
    transitions = source_outages.selectExpr(
        "sync_source",
        "stack(2, 'down', 1L, began, 'recovered', n_failures, ended) AS (alert, n_failures, run)",
    )
    return transitions.dropna(subset="run").select(
        "run.run_id",
        "sync_source",
        "alert",
        "n_failures",
        "run.finished_at",
        "run.error_text",
    )


def compute_source_health(source_outages: DataFrame) -> DataFrame:
    """Compute `open_failures` for each source returned by `detect_outages`; 0 if the source has recovered."""
    return aggregate_by(
        source_outages,
        ["sync_source"],
        open_failures="sum(IF(ended IS NULL, n_failures, 0))",
    )
