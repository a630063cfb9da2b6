"""Store initialization, public views, and validation of the key constraints that Parquet cannot enforce."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreledger.operators.groups import aggregate_by
from shoreledger.session import run_concurrently
from shoreledger.sources.schemas import (
    FACILITIES,
    FACILITY_EVENTS,
    PUBLIC_TABLES,
    STORE_TABLES,
    TableSpec,
)
from shoreledger.sources.store import Store
from shoreledger.sources.tables import read_table
from shoreledger.sources.workspace import checkpoint_eagerly

_AUDIT_COUNT_COLUMNS = ("n_rows", "n_ids", "n_keys", "n_null_cells", "n_orphans")


class KeyConstraintError(ValueError):
    """A stored table violates a primary, unique or foreign key constraint."""


def set_up_store(store: Store, source_folder: str | None = None) -> DataFrame:
    """Create missing tables, validate all key constraints, and only then create the public views. Idempotent.

    Returns the `audit_store` result, with `is_public` for each table.
    """
    create_tables(store, STORE_TABLES, source_folder)
    audit_results = checkpoint_eagerly(audit_store(store))
    violations = audit_results.filter(
        "n_ids < n_rows OR n_keys < n_rows OR n_orphans > 0"
    ).collect()
    if violations:
        raise KeyConstraintError(
            "; ".join(str(violation.asDict()) for violation in violations)
        )
    return audit_results.withColumn(
        "is_public", F.col("table_name").isin(create_public_views(store))
    )


def create_tables(
    store: Store, specs: Sequence[TableSpec], source_folder: str | None = None
) -> None:
    """Create any missing tables, loading each from the table of the same name in `source_folder` if given."""

    def create_table(spec: TableSpec) -> None:
        store.table(spec).create(
            read_table(store.spark, source_folder, spec) if source_folder else None
        )

    run_concurrently(
        store.spark,
        *(
            partial(create_table, spec)
            for spec in specs
            if store.table(spec).version() == 0
        ),
    )


def create_public_views(store: Store) -> list[str]:
    """Register each public table's current version as the temp view `public_<name>`, and return the table names."""
    for spec in PUBLIC_TABLES:
        store.table(spec).read().createOrReplaceTempView(f"public_{spec.name}")
    return [spec.name for spec in PUBLIC_TABLES]


def audit_store(store: Store) -> DataFrame:
    """Return one row per table with counts of rows, distinct ids, distinct keys, null cells and orphaned rows."""
    tables = {spec.name: store.table(spec).read() for spec in STORE_TABLES}
    count_dfs = [
        df for spec in STORE_TABLES for df in _key_counts(tables[spec.name], spec)
    ]
    events_per_facility = aggregate_by(
        tables[FACILITY_EVENTS.name].dropna(subset="facility_id"),
        ["facility_id"],
        n_orphans="count(*)",
    )
    orphans = events_per_facility.join(
        tables[FACILITIES.name], "facility_id", "left_anti"
    )
    count_dfs.append(
        orphans.selectExpr(f"'{FACILITY_EVENTS.name}' AS table_name", "n_orphans")
    )
    all_counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    return aggregate_by(
        all_counts,
        ["table_name"],
        **{name: f"coalesce(sum({name}), 0)" for name in _AUDIT_COUNT_COLUMNS},
    )


def _key_counts(df: DataFrame, spec: TableSpec) -> list[DataFrame]:
    name_expr = f"'{spec.name}' AS table_name"
    null_cells = " + ".join(f"int({column} IS NULL)" for column in spec.columns)
    count_exprs = [
        "count(*) AS n_rows",
        f"sum({null_cells}) AS n_null_cells",
        f"count(DISTINCT {spec.id_column}) AS n_ids",
    ]
    if spec.key == (spec.id_column,):
        return [
            df.selectExpr(
                name_expr, *count_exprs, f"count(DISTINCT {spec.id_column}) AS n_keys"
            )
        ]
    return [
        df.selectExpr(name_expr, *count_exprs),
        df.select(*spec.key).distinct().selectExpr(name_expr, "count(*) AS n_keys"),
    ]
