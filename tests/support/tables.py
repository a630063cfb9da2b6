"""Helpers for building and reading small input tables without Spark, and querying them with DuckDB."""

from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoreledger.sources.schemas import TableSpec

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the spec's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}),
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(spec, rows))


def write_table(
    tables_dir: Path, spec: TableSpec, rows: list[dict], n_files: int = 1
) -> str:
    """Write an input table, distributing rows round-robin across Parquet files, and return `tables_dir`."""
    path = tables_dir / f"{spec.name}.parquet"
    path.mkdir(parents=True)
    for i in range(n_files):
        pq.write_table(arrow_table(spec, rows[i::n_files]), path / f"part-{i}.parquet")
    return str(tables_dir)


def load(tables_dir: str, spec: TableSpec) -> list[dict]:
    """Read an input table's rows, sorted by its ID (first) column."""
    return (
        pq.read_table(Path(tables_dir) / f"{spec.name}.parquet")
        .sort_by(spec.id_column)
        .to_pylist()
    )


def run_sql(sql: str, tables_dir: str, **overrides: pa.Table) -> list[dict]:
    """Run a DuckDB query over the tables in `tables_dir`, substituting any tables passed in `overrides`."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            if path.stem not in overrides:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        for name, table in overrides.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table().to_pylist()
