"""Streaming jobs that track compliance cases from facility pages and events."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import prune_stored_rows, skew_join
from shoreledger.plans import cases, pages
from shoreledger.sources.schemas import FACILITIES, TableSpec
from shoreledger.sources.store import Store
from shoreledger.sources.workspace import checkpoint_eagerly
from shoreledger.streaming.runner import (
    BATCHES,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    for_each_batch,
    start_aggregate_upsert,
)

CASE_FEED = TableSpec(
    "case_feed",
    dict(
        facility_id="string",
        section_label="string",
        case_ref="string",
        case_status="string",
        page_id="bigint",
        scraped_at="timestamp",
        owner_name="string",
    ),
    key=(*cases.CASE_KEY, "case_status"),
)
CASE_STATUS = TableSpec(
    "case_status",
    dict(
        facility_id="string",
        section_label="string",
        case_ref="string",
        case_status="string",
        event_id="bigint",
        first_seen="timestamp",
        last_seen="timestamp",
        n_sightings="bigint",
    ),
    key=cases.CASE_KEY,
)


def start_case_feed(
    detail_pages: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Append the first occurrence of each (case, status) pair to the feed, enriched with the stored facility owner.

    Deduplication uses streaming state, so batches never read the feed.
    """
    feed = store.table(CASE_FEED)

    def append_new_statuses(batch: DataFrame, batch_number: int) -> None:
        # A replayed batch must still be evaluated, or the state store would not be updated.
        new_statuses = checkpoint_eagerly(
            batch.filter("first_batch = last_batch").select(
                *CASE_FEED.key, "earliest.*"
            )
        )
        if feed.mark(BATCHES) < batch_number:
            owners = prune_stored_rows(
                store.table(FACILITIES).read().select("facility_id", "owner_name"),
                new_statuses,
                "facility_id",
            )
            feed.append(
                skew_join(new_statuses, owners, ["facility_id"]),
                {BATCHES: batch_number},
            )

    case_events = pages.extract_events(detail_pages).filter(
        "case_ref <> '' AND case_status <> ''"
    )
    # In a streaming query, current_timestamp() is the batch timestamp and stays the same on replay.
    seen_statuses = aggregate_by(
        case_events.selectExpr("*", "current_timestamp() AS batch"),
        CASE_FEED.key,
        earliest="min(struct(page_id, scraped_at))",
        first_batch="min(batch)",
        last_batch="max(batch)",
    )
    return [
        for_each_batch(
            seen_statuses, store, CASE_FEED.name, append_new_statuses, trigger
        )
    ]


def start_case_status(
    events: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Upsert the latest status of each case. A late event never overwrites a newer status."""
    return [
        start_aggregate_upsert(
            cases.current_status(events), store, CASE_STATUS, trigger
        )
    ]
