"""Streaming ingestion of lab results."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoreledger.plans import readings, replicates
from shoreledger.sources.schemas import RAW_READINGS, TableSpec
from shoreledger.sources.store import Store
from shoreledger.streaming.runner import (
    BATCHES,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    for_each_batch,
    start_aggregate_upsert,
)

COLLAPSED_READINGS = TableSpec(
    "collapsed_readings",
    dict(
        water_body="string",
        matrix="string",
        station="string",
        analyte="string",
        sample_date="date",
        measured="double",
        unit="string",
        n_source_rows="bigint",
        value_range="double",
        laboratory="string",
    ),
    key=readings.SAMPLE_KEY,
)
VALUE_PARSE_FAILURES = TableSpec(
    "value_parse_failures",
    dict(
        row_no="bigint",
        water_body="string",
        matrix="string",
        station="string",
        analyte="string",
        sample_year="int",
        value_text="string",
        unit="string",
    ),
    key=RAW_READINGS.key,
)
UNKEYED_READINGS = TableSpec(
    "unkeyed_readings",
    {**RAW_READINGS.columns, "lacking": "array<string>"},
    RAW_READINGS.key,
)


def start_replicate_collapse(
    raw: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Upsert each sample's aggregated reading, including arbitrarily late replicates, and quarantine invalid rows."""

    def quarantine_invalid_rows(batch: DataFrame, batch_number: int) -> None:
        for spec, invalid_rows in [
            (VALUE_PARSE_FAILURES, readings.find_parse_failures(readings.typed(batch))),
            (UNKEYED_READINGS, readings.find_unkeyed_rows(batch)),
        ]:
            if store.table(spec).mark(BATCHES) < batch_number:
                store.table(spec).append(invalid_rows, {BATCHES: batch_number})

    samples = replicates.finalize_samples(
        replicates.compute_partial_aggregates(readings.typed(raw))
    )
    return [
        start_aggregate_upsert(samples, store, COLLAPSED_READINGS, trigger),
        for_each_batch(raw, store, "faulty_readings", quarantine_invalid_rows, trigger),
    ]
