"""Readers for input tables stored as `<name>.parquet` in a single folder."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from shoreledger.session import SCAN_SETTINGS, apply_defaults
from shoreledger.sources.schemas import TableSpec, require_columns
from shoreledger.sources.store import Store


def table_path(folder: str, spec: TableSpec) -> str:
    """Return the path of a table in an input folder."""
    return posixpath.join(folder, f"{spec.name}.parquet")


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table from an input folder, or its current version if the folder is a store."""
    table = Store(spark, folder).table(spec)
    return (
        table.read()
        if table.version()
        else read_parquet(spark, table_path(folder, spec), spec)
    )


def read_parquet(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a table and cast it to its declared schema. Missing columns raise an error instead of being null-filled."""
    apply_defaults(spark, SCAN_SETTINGS)
    df = spark.read.parquet(path)
    if df.dtypes == list(spec.columns.items()):
        return df
    require_columns(df.columns, spec.columns, spec.name)
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in spec.columns.items()
        )
    )
