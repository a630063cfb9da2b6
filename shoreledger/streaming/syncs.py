"""Streaming alerts from the sync run log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoreledger.plans import syncs
from shoreledger.sources.schemas import TableSpec
from shoreledger.sources.store import Store
from shoreledger.sources.workspace import checkpoint_eagerly
from shoreledger.streaming.runner import (
    BATCHES,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    for_each_batch,
)

SYNC_ALERTS = TableSpec(
    "sync_alerts",
    dict(
        run_id="bigint",
        sync_source="string",
        alert="string",
        n_failures="bigint",
        finished_at="timestamp",
        error_text="string",
    ),
    key=("run_id",),
)
SOURCE_HEALTH = TableSpec(
    "source_health",
    dict(sync_source="string", open_failures="bigint"),
    key=("sync_source",),
)


def start_alerts(
    runs: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Append one alert when a source starts failing and one when it recovers.

    State is kept in a table because per-key streaming state would route all runs of a hot source through one task.
    """
    alerts_table = store.table(SYNC_ALERTS)
    health_table = store.table(SOURCE_HEALTH)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        if health_table.mark(BATCHES) >= batch_number:
            return
        outages = checkpoint_eagerly(
            syncs.detect_outages(batch_df, health_table.read())
        )
        # Commit the health table last so that a replayed batch is evaluated against the same state.
        if alerts_table.mark(BATCHES) < batch_number:
            alerts_table.append(syncs.build_alerts(outages), {BATCHES: batch_number})
        health_table.patch(
            syncs.compute_source_health(outages), {BATCHES: batch_number}
        )

    return [for_each_batch(runs, store, SYNC_ALERTS.name, process_batch, trigger)]
