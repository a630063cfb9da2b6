"""Output writers. They fail if the path already exists, so one run cannot overwrite another's output."""

from pyspark.sql import DataFrame

# Escape quotes by doubling them and keep leading and trailing whitespace, so text round-trips unchanged.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Sorted text compresses well even at the fastest level.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# By default Parquet checks the row group size only every 100 rows, which is too infrequent for very large values.
LARGE_VALUE_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}


def write_parquet(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write `rows` as Parquet and return a DataFrame backed by the written files."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write `rows` as human-readable UTF-8 CSV with a header and return a DataFrame backed by the written files."""
    rows.write.options(**LOSSLESS_CSV_OPTIONS, **options).csv(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .options(**LOSSLESS_CSV_OPTIONS, multiLine="true")
        .csv(path)
    )
