"""Monthly sync: clean a full export, then upsert the readings of the published water bodies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreledger.jobs.cleaning import ExportSource, clean_export, read_clean_table
from shoreledger.jobs.run_log import SyncRun, logged_run
from shoreledger.operators.upsert import prepare_upsert, with_upsert_outcome
from shoreledger.plans import publishing
from shoreledger.settings import CleaningRules, PublishScope
from shoreledger.sources.files import Folder
from shoreledger.sources.schemas import PUBLISHED_READINGS
from shoreledger.sources.store import Store
from shoreledger.sources.workspace import checkpoint_eagerly, staged

# Default source name in the run log.
SOURCE = "readings:national"

# Every run writes a CSV copy of its clean table. Copies too long to open in a spreadsheet anyway are gzipped.
MAX_PLAIN_CSV_ROWS = 1 << 20


def sync_readings(
    export: ExportSource,
    output: str,
    store: Store,
    scope: PublishScope = PublishScope(),
    rules: CleaningRules = CleaningRules(),
    source: str = SOURCE,
) -> DataFrame:
    """Run one sync and return the full stored table with each row's `outcome`.

    Before the store is modified, the clean table and its reports are written to a folder under `output` named after
    the run's start time. The run is logged under `source`. Safe to retry after a failure at any point.
    """
    with logged_run(store, source) as run:
        folder = Folder(store.spark, output) / run.folder_name
        cleaned = clean_export(
            store.spark, export, folder, rules, gzip_above=MAX_PLAIN_CSV_ROWS
        )
        return _upsert_readings(cleaned.clean, store, scope, run)


def publish_cleaned(
    run_folder: str,
    store: Store,
    scope: PublishScope = PublishScope(),
    source: str = SOURCE,
) -> DataFrame:
    """Publish an earlier run's clean table and log the run. Avoids cleaning again after a failed store write."""
    with logged_run(store, source) as run:
        return _upsert_readings(
            read_clean_table(store.spark, run_folder), store, scope, run
        )


def write_request_bodies(
    rows: DataFrame, path: str, batch_rows: int = publishing.BATCH_ROWS
) -> DataFrame:
    """Write the rows for a remote store as one JSON array per line, in batch order, and return each batch's totals."""
    batches = checkpoint_eagerly(publishing.build_request_batches(rows, batch_rows))
    batches.select("body").write.text(path)
    return batches.drop("body")


def _upsert_readings(
    clean_readings: DataFrame, store: Store, scope: PublishScope, run: SyncRun
) -> DataFrame:
    """Upsert the readings in scope, writing only new and changed rows.

    Existing readings keep their id and original insert timestamp.
    """
    table = store.table(PUBLISHED_READINGS)
    rows = publishing.select_rows_to_publish(clean_readings, scope)
    version = table.version()
    stored = table.read()
    n_rows = rows.count()
    if n_rows == 0:
        return stored.withColumn("outcome", F.lit("kept"))

    on_insert = {"reading_id": table.fresh_ids(), "synced_at": F.lit(run.started_at)}
    incoming = publishing.deduplicate_by_store_key(rows)
    key = publishing.STORE_KEY
    merged = staged(
        prepare_upsert(stored.filter(scope.holds_body()), incoming, key, on_insert)
    )
    table.patch(merged.filter("is_news").select(stored.columns), based_on=version)
    run.rows_written += n_rows
    # The upsert cannot affect out-of-scope water bodies, so their rows skip the join.
    out_of_scope = stored.filter(~scope.holds_body().eqNullSafe(True)).withColumn(
        "outcome", F.lit("kept")
    )
    return with_upsert_outcome(table.read(scope.holds_body()), merged, key).unionByName(
        out_of_scope
    )
