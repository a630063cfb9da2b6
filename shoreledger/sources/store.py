"""A store of Parquet tables with atomic commits.

Each change is written to a new folder and committed by a small versioned manifest listing the table's folders.
Readers only see folders listed in a manifest, so a job that fails midway leaves the table unchanged and needs no
cleanup. Files are never overwritten or deleted. Each table supports one writer at a time: a writer that conflicts
with a concurrent commit fails with FileExistsError.
"""

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreledger.operators.groups import last_by
from shoreledger.session import get_shuffle_partitions, estimate_partition_count
from shoreledger.sources.files import Folder
from shoreledger.sources.schemas import TableSpec, require_columns
from shoreledger.sources.sinks import write_parquet

# Boolean column that marks a key as deleted in a patch.
TOMBSTONE_COLUMN = "_removed"

# Compact this many folders of one tier into one of the next, so n small writes leave O(log n) folders to read.
FOLD_AT = 16

# Small pages let point lookups skip most of a sorted table.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

Marks = Mapping[str, int]


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    parts: Sequence[str] = ()
    patches: Sequence[str] = ()
    appended: Sequence[str] | None = None
    marks: Marks = field(default_factory=dict)
    # Upper bound on the total row count of all patches.
    n_patched: int = 0


class Table:
    """A versioned table in the store.

    Writes return the written rows, including any columns outside the declared schema, which `read` ignores. A write
    may include `marks`: named progress counters committed atomically with the data, which tell a restarted job where
    to resume.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)

    def version(self) -> int:
        """The number of changes committed so far; 0 if the table does not exist."""
        return bisect_left(
            range(1, self._beyond_last()),
            True,
            key=lambda version: not self._has(version),
        )

    def mark(self, name: str) -> int:
        """Return the last committed value of a progress counter, or 0 if it is unset."""
        return self._current().marks.get(name, 0)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return a snapshot of the current version. Later commits do not affect the returned DataFrame.

        `predicate` is pushed down before patches are merged, so a patch row must match it if the row it replaces does.
        """
        return self._rows(self._current(), predicate)

    def appended_between(self, start_version: int, end_version: int) -> DataFrame:
        """Return the rows appended between `start_version` (exclusive) and `end_version` (inclusive)."""
        appended_parts = [
            self._manifest(version).appended
            for version in range(start_version + 1, end_version + 1)
        ]
        if None in appended_parts:
            raise ValueError(
                f"stored rows of {self.spec.name} were changed after version {start_version}"
            )
        return self._scan(
            [part for parts in appended_parts for part in parts], self.spec.ddl
        )

    def fresh_ids(self) -> Column:
        """Generate unique IDs above all stored IDs, including superseded ones. Avoids a shuffle but leaves gaps."""
        manifest = self._current()
        df = self._scan([*manifest.parts, *manifest.patches], self.spec.ddl)
        return F.monotonically_increasing_id() + (
            (df.agg(F.max(self.spec.id_column)).first()[0] or 0) + 1
        )

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table, populated from `df` if given. Does nothing if the table already exists."""
        if self.version() == 0:
            parts = [] if df is None else [self._write(df)[0]]
            self._commit(_Manifest(), parts=parts, appended=parts)

    def append(
        self, df: DataFrame, marks: Marks | None = None, based_on: int | None = None
    ) -> DataFrame:
        """Append rows without modifying existing ones. Fails if the table has changed since version `based_on`."""
        base = self._current() if based_on is None else self._manifest(based_on)
        part, written = self._write(df, tier=0)
        parts = self._folded(
            [*base.parts, part],
            lambda tier_parts: self._scan(tier_parts, self.spec.ddl),
        )
        self._commit(base, marks, parts=parts, appended=[part])
        return written

    def insert(self, df: DataFrame) -> DataFrame:
        """Assign IDs from `fresh_ids` to new rows and append them."""
        version = self.version()
        return self.append(
            df.withColumn(self.spec.id_column, self.fresh_ids()), based_on=version
        )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace the table contents with the result of applying `transform` to the current rows."""
        base = self._current()
        part, written = self._write(transform(self._rows(base)))
        self._commit(base, parts=[part], patches=[], n_patched=0)
        return written

    def patch(
        self, df: DataFrame, marks: Marks | None = None, based_on: int | None = None
    ) -> DataFrame:
        """Upsert rows, one per key, at a cost independent of table size. A true `TOMBSTONE_COLUMN` deletes the key."""
        base = self._current() if based_on is None else self._manifest(based_on)
        is_deleted = (
            F.col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else F.lit(False)
        )
        versioned = df.withColumns(
            {TOMBSTONE_COLUMN: is_deleted, "_version": F.lit(base.version + 1)}
        )
        part, written = self._write(versioned, tier=0)
        n_rows = written.count()
        merge_patches = partial(self._last_patches, n_rows=base.n_patched + n_rows)
        patches = self._folded([*base.patches, part], merge_patches)
        self._commit(base, marks, patches=patches, n_patched=base.n_patched + n_rows)
        return written.select(*df.columns)

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders from earlier versions and failed writes, for use by a retention policy."""
        manifest = self._current()
        referenced = {*manifest.parts, *manifest.patches}
        return [
            self._folder / f"data/{name}"
            for name in self._folder.names("data/*")
            if name not in referenced
        ]

    def _has(self, version: int) -> bool:
        return self._folder.holds(_manifest_path(version))

    def _beyond_last(self) -> int:
        return next(
            1 << exponent for exponent in count() if not self._has(1 << exponent)
        )

    def _current(self) -> _Manifest:
        return self._manifest(self.version())

    def _manifest(self, version: int) -> _Manifest:
        return (
            _Manifest(**json.loads(self._folder.read_text(_manifest_path(version))))
            if version
            else _Manifest()
        )

    def _commit(
        self,
        base: _Manifest,
        marks: Marks | None = None,
        **manifest_fields: Sequence[str] | int,
    ) -> None:
        changes = {
            "marks": {**base.marks, **(marks or {})},
            "appended": None,
            **manifest_fields,
        }
        manifest = replace(base, version=base.version + 1, **changes)
        self._folder.create_text(
            _manifest_path(manifest.version), json.dumps(asdict(manifest))
        )

    def _write(self, df: DataFrame, tier: int | str = "whole") -> tuple[str, DataFrame]:
        declared_cols = self.spec.columns
        require_columns(df.columns, declared_cols, f"a write to {self.spec.name}")
        conformed = df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in declared_cols.items()
            ),
            *(name for name in df.columns if name not in declared_cols),
        )
        part = f"{tier}-{uuid.uuid4().hex}"
        if self.spec.sorted_by is None:
            return part, write_parquet(conformed, self._folder / f"data/{part}")
        return part, write_parquet(
            conformed.sort(self.spec.sorted_by),
            self._folder / f"data/{part}",
            **_SMALL_PAGE_OPTIONS,
        )

    def _folded(
        self, parts: list[str], read_parts: Callable[[Sequence[str]], DataFrame]
    ) -> list[str]:
        for tier in count():
            tier_parts = [name for name in parts if name.startswith(f"{tier}-")]
            if len(tier_parts) < FOLD_AT:
                return parts
            parts = [
                *(name for name in parts if name not in tier_parts),
                self._write(read_parts(tier_parts), tier + 1)[0],
            ]

    def _rows(self, manifest: _Manifest, predicate: Column | None = None) -> DataFrame:
        df = self._scan(manifest.parts, self.spec.ddl, predicate)
        if not manifest.patches:
            return df
        latest_patches = self._last_patches(
            manifest.patches, manifest.n_patched, predicate
        )
        upserts = latest_patches.filter(f"NOT {TOMBSTONE_COLUMN}").drop(
            TOMBSTONE_COLUMN, "_version"
        )
        unchanged = df.join(
            self._scan(manifest.patches, self.spec.ddl, predicate),
            list(self.spec.key),
            "left_anti",
        )
        return unchanged.unionByName(upserts).select(*self.spec.columns)

    def _last_patches(
        self, patches: Sequence[str], n_rows: int, predicate: Column | None = None
    ) -> DataFrame:
        df = self._scan(
            patches,
            f"{self.spec.ddl}, {TOMBSTONE_COLUMN} boolean, _version int",
            predicate,
        )
        if len(patches) == 1:
            return df
        # Keys are unique within a patch, so map-side aggregation would add a sort without reducing the shuffle.
        key = self.spec.key
        n_partitions = estimate_partition_count(self.spark, n_rows)
        repartitioned = (
            df.repartition(n_partitions, *key)
            if n_partitions > get_shuffle_partitions(self.spark)
            else df.repartition(*key)
        )
        return last_by(repartitioned, key, ["_version"])

    def _scan(
        self, parts: Sequence[str], ddl: str, predicate: Column | None = None
    ) -> DataFrame:
        df = self.spark.read.schema(ddl).parquet(
            *(self._folder / f"data/{part}" for part in parts)
        )
        return df.filter(
            F.lit(bool(parts)) if predicate is None or not parts else predicate
        )


class Store:
    """A collection of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`. A table that has never been written reads as empty."""
        return Table(self.spark, posixpath.join(self.root, spec.name), spec)

    def stream_folder(self, name: str) -> str:
        """Return a stream's checkpoint location, kept next to its target tables because neither is usable alone."""
        return posixpath.join(self.root, "streams", name)


def _manifest_path(version: int) -> str:
    return f"manifests/{version:010d}.json"
