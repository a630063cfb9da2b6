"""Tests for atomic store commits and for staging intermediate results in the cluster's shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from shoreledger.jobs.store_setup import KeyConstraintError, set_up_store
from shoreledger.sources import schemas
from shoreledger.sources.schemas import MissingColumnsError, TableSpec
from shoreledger.sources.sinks import write_csv, write_parquet
from shoreledger.sources.store import TOMBSTONE_COLUMN
from shoreledger.sources.tables import read_table
from shoreledger.sources.workspace import get_shared_folder, staged
from tests.support.faults import stopped_at
from tests.support.tables import make_df

NOTES = TableSpec("notes", dict(note_id="bigint", text="string"), key=("note_id",))


@pytest.fixture
def notes(spark):
    """Return a factory that builds a notes DataFrame from a mapping of note ID to text."""
    return lambda texts: make_df(
        spark,
        NOTES,
        [dict(note_id=note_id, text=text) for note_id, text in texts.items()],
    )


@pytest.fixture
def table(store, notes):
    notes_table = store.table(NOTES)
    notes_table.create(notes({1: "one", 2: "two"}))
    return notes_table


def read_sorted_rows(table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert read_sorted_rows(store.table(NOTES)) == []
    assert store.table(NOTES).read().dtypes == list(NOTES.columns.items())


def test_create_is_noop_when_table_exists(table, notes):
    table.create(notes({9: "nine"}))
    assert read_sorted_rows(table) == [(1, "one"), (2, "two")]


def test_read_snapshot_is_isolated_from_rewrite(table):
    snapshot_df = table.read()
    table.rewrite(lambda df: df.filter("note_id = 1"))
    assert (snapshot_df.count(), read_sorted_rows(table)) == (2, [(1, "one")])


def test_interrupted_write_commits_neither_rows_nor_marks(table, notes):
    with stopped_at(NOTES.name):
        table.append(notes({3: "three"}), {"progress": 1})
    assert (
        len(read_sorted_rows(table)),
        table.mark("progress"),
        len(table.unused_folders()),
    ) == (2, 0, 1)

    table.append(notes({3: "three"}), {"progress": 1})
    assert (len(read_sorted_rows(table)), table.mark("progress")) == (3, 1)


def test_concurrent_write_conflict_raises_without_data_loss(table, notes):
    def transform_with_concurrent_append(df):
        table.append(notes({3: "three"}))
        return df

    with pytest.raises(FileExistsError):
        table.rewrite(transform_with_concurrent_append)
    assert len(read_sorted_rows(table)) == 3


def test_patch_upserts_and_deletes_keys_across_compaction(table, notes, monkeypatch):
    monkeypatch.setattr("shoreledger.sources.store.FOLD_AT", 2)
    table.patch(notes({1: None, 3: "three"}))
    table.patch(
        notes({2: "gone", 3: "gone"}).selectExpr("*", f"true AS {TOMBSTONE_COLUMN}")
    )
    assert read_sorted_rows(table) == [(1, None)]
    table.patch(notes({2: "back"}))
    assert read_sorted_rows(table) == [(1, None), (2, "back")]


def test_small_appends_are_compacted_and_remain_readable_by_version(
    table, notes, monkeypatch
):
    monkeypatch.setattr("shoreledger.sources.store.FOLD_AT", 2)
    for note_id in range(3, 8):
        table.append(notes({note_id: "more"}))
    assert ([note_id for note_id, _ in read_sorted_rows(table)], table.version()) == (
        list(range(1, 8)),
        6,
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert sorted(row.note_id for row in table.appended_between(2, 4).collect()) == [
        4,
        5,
    ]


def test_patch_rejects_stale_version(table, notes):
    table.append(notes({3: "three"}))
    with pytest.raises(FileExistsError):
        table.patch(notes({3: "mine"}), based_on=1)


def test_insert_generates_unique_ids(spark, table):
    table.insert(spark.range(50, numPartitions=4).selectExpr("'new' AS text"))
    assert len(dict(read_sorted_rows(table))) == 52


def test_append_rejects_missing_column(table, notes):
    with pytest.raises(MissingColumnsError, match="text"):
        table.append(notes({3: "three"}).drop("text"))


def test_setup_creates_public_views_except_for_sync_runs(spark, store, awkward_tables):
    set_up_store(store, awkward_tables)
    assert spark.sql("SELECT count(*) FROM public_facilities").first()[0] == 40
    assert not spark.catalog.tableExists("public_sync_runs")
    assert read_table(spark, store.root, schemas.SYNC_RUNS).count() == 700


@pytest.mark.parametrize(
    ("spec", "rows"),
    [
        (schemas.FACILITIES, [dict(facility_id="twice"), dict(facility_id="twice")]),
        (
            schemas.PUBLISHED_READINGS,
            [dict(reading_id=1, matrix="AGUA"), dict(reading_id=2, matrix="BIOTA")],
        ),
        (schemas.FACILITY_EVENTS, [dict(event_id=1, facility_id="unknown")]),
    ],
    ids=["primary", "unique", "foreign"],
)
def test_setup_raises_on_key_constraint_violation(spark, store, spec, rows):
    store.table(spec).create(make_df(spark, spec, rows))
    with pytest.raises(KeyConstraintError, match=spec.name):
        set_up_store(store)


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_sinks_do_not_overwrite_existing_output(notes, tmp_path, write):
    (tmp_path / "earlier.txt").write_text("keep me")
    with pytest.raises(AnalysisException, match="already exists"):
        write(notes({1: "one"}), str(tmp_path))
    assert (tmp_path / "earlier.txt").exists()


def test_intermediate_results_are_staged_in_shared_folder(spark):
    shared_uri = Path(get_shared_folder(spark).removeprefix("file:")).as_uri()
    files = staged(spark.range(3)).inputFiles()
    assert files and all(file.startswith(shared_uri) for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_generated_ids_exceed_ids_inserted_by_patch(spark, store, notes):
    table = store.table(NOTES)
    table.create(notes({1: "a"}))
    table.patch(notes({7: "b"}))
    assert spark.range(0, 1, numPartitions=1).select(table.fresh_ids()).first()[0] == 8
