"""Streaming jobs for citizen reports."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoreledger.functions.times import to_micros, period_index
from shoreledger.jobs.intake import ingest_reports
from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import skew_join
from shoreledger.plans import reports as report_plans
from shoreledger.plans.reports import EPISODE_GAP, MAP_CELL
from shoreledger.sources.schemas import TableSpec
from shoreledger.sources.store import TOMBSTONE_COLUMN, Store
from shoreledger.sources.workspace import checkpoint_eagerly
from shoreledger.streaming.runner import (
    BATCHES,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    for_each_batch,
    start_aggregate_upsert,
)

HOURLY_REPORTS = TableSpec(
    "hourly_reports",
    dict(
        hour_start="timestamp",
        report_kind="string",
        n_reports="bigint",
        n_told="bigint",
        n_late="bigint",
    ),
    key=("hour_start", "report_kind"),
)

# Store episodes of every size, because a late report can merge two small episodes into a significant one. Timestamps
# are also stored as epoch microseconds so that Parquet data skipping works regardless of the physical timestamp type.
_EPISODE = dict(
    cell_y="int",
    cell_x="int",
    began_at="timestamp",
    ended_at="timestamp",
    n_reports="bigint",
    n_told="bigint",
)
REPORT_EPISODES = TableSpec(
    "report_episodes",
    {**_EPISODE, "began_micros": "bigint", "ended_micros": "bigint"},
    key=(*MAP_CELL, "began_at"),
    sorted_by="began_micros",
)

# The scan filter has one predicate per week in the batch. Batches with more weeks than this fall back to a full scan.
_MAX_FILTER_WEEKS = 64


def start_intake(
    submissions: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Start ingesting submissions into the store. The intake ledger makes batch replays idempotent."""
    return [
        for_each_batch(
            submissions,
            store,
            "intake",
            lambda batch_df, _: ingest_reports(batch_df, store),
            trigger,
        )
    ]


def start_hourly_counts(
    reports: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Keep the hourly counts of reports current. The state grows with the calendar, not with the reports."""
    return [
        start_aggregate_upsert(
            report_plans.count_by_hour(reports), store, HOURLY_REPORTS, trigger
        )
    ]


def start_episodes(
    reports: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Start incrementally sessionizing reports into episodes per map cell.

    Spark's session windows must either drop late rows or emit all sessions on every batch. Instead, each batch reads
    only the stored episodes close to it in time, then upserts extended episodes and deletes merged ones in one commit.
    """
    table = store.table(REPORT_EPISODES)

    def merge_batch(batch_df: DataFrame, batch_number: int) -> None:
        if table.mark(BATCHES) >= batch_number:
            return
        bursts = checkpoint_eagerly(report_plans.aggregate_bursts(batch_df))
        candidates = table.read(_candidate_episode_filter(bursts)).select(*_EPISODE)
        existing = checkpoint_eagerly(
            skew_join(
                candidates, bursts.select(*MAP_CELL).distinct(), MAP_CELL, "left_semi"
            )
        )
        merged = report_plans.merge_episodes(existing.unionByName(bursts))
        join_keys = list(REPORT_EPISODES.key)
        joined = merged.join(
            existing.selectExpr(
                *join_keys, "n_reports AS n_before", "ended_at AS ended_before"
            ),
            join_keys,
            "full_outer",
        )
        # Episodes only grow and tombstones keep their time range, so a scan matching a row also matches its next version.
        changes = joined.filter("NOT n_reports <=> n_before").selectExpr(
            *_EPISODE,
            "unix_micros(began_at) AS began_micros",
            "unix_micros(nvl(ended_at, ended_before)) AS ended_micros",
            f"n_reports IS NULL AS {TOMBSTONE_COLUMN}",
        )
        table.patch(changes, {BATCHES: batch_number})

    return [for_each_batch(reports, store, REPORT_EPISODES.name, merge_batch, trigger)]


def current_episodes(store: Store, min_reports: int = 3) -> DataFrame:
    """Return stored episodes with at least `min_reports` reports, including open episodes."""
    return (
        store.table(REPORT_EPISODES)
        .read()
        .filter(F.col("n_reports") >= min_reports)
        .select(*_EPISODE)
    )


def _candidate_episode_filter(bursts: DataFrame) -> Column | None:
    """Return a predicate matching every stored episode that could merge with a burst, or None for a full scan."""
    week_bounds = aggregate_by(
        bursts.withColumn("week", period_index("began_at", timedelta(weeks=1))),
        ["week"],
        earliest=f"min(unix_micros(began_at)) - {to_micros(EPISODE_GAP)}",
        latest=f"max(unix_micros(ended_at)) + {to_micros(EPISODE_GAP)}",
    ).take(_MAX_FILTER_WEEKS + 1)
    predicates = (
        F.expr(f"ended_micros >= {week.earliest} AND began_micros <= {week.latest}")
        for week in week_bounds
    )
    return (
        reduce(or_, predicates, F.lit(False))
        if len(week_bounds) <= _MAX_FILTER_WEEKS
        else None
    )
