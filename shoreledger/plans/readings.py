"""Type parsing, region filtering and validation of raw lab results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreledger.functions.parsing import (
    parse_dmy_date,
    parse_number,
    parse_year,
    null_if_missing,
)
from shoreledger.functions.text import contains_any
from shoreledger.sources.schemas import RAW_COLUMNS, require_columns

# Lab results that share this key are replicates of one sample.
SAMPLE_KEY = ("water_body", "matrix", "station", "analyte", "sample_date")
HAS_SAMPLE_KEY = " AND ".join(f"{name} IS NOT NULL" for name in SAMPLE_KEY)

# Sort key for the rows of a single export.
EXPORT_ORDER = ("row_no",)

TYPED_COLUMNS = (
    "water_body",
    "matrix",
    "station",
    "place_name",
    "analyte",
    "sample_date",
    "measured",
    "unit",
    "lat",
    "lon",
    "sample_year",
    "semester",
    "laboratory",
    "criterion",
)


def typed(raw: DataFrame) -> DataFrame:
    """Parse `sample_date`, `measured`, `lat`, `lon` and `sample_year`, and null out missing-value markers in labels.

    The `*_text` columns are left unchanged for reporting. Spark prunes any parsed column not used downstream.
    """
    require_columns(raw.columns, RAW_COLUMNS, "the raw readings")
    return raw.withColumns(
        {
            **{
                name: null_if_missing(name)
                for name in RAW_COLUMNS
                if name in TYPED_COLUMNS
            },
            "sample_date": parse_dmy_date(F.col("date_text")),
            "measured": parse_number(F.col("value_text")),
            "lat": parse_number(F.col("lat_text")),
            "lon": parse_number(F.col("lon_text")),
            "sample_year": parse_year(F.col("year_text")),
        }
    )


def filter_by_region(readings: DataFrame, keywords: Sequence[str] | None) -> DataFrame:
    """Keep readings whose water body contains any of the keywords, or all readings if `keywords` is None."""
    return (
        readings
        if keywords is None
        else readings.filter(contains_any("water_body", keywords))
    )


def find_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return typed readings with a null value or an incomplete sample key."""
    return readings.filter(f"measured IS NULL OR NOT ({HAS_SAMPLE_KEY})")


def find_parse_failures(
    readings: DataFrame, order_cols: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Return typed readings whose value did not parse as a number, along with the original text."""
    return readings.filter("measured IS NULL").select(
        *order_cols,
        "water_body",
        "matrix",
        "station",
        "analyte",
        "sample_year",
        null_if_missing("value_text").alias("value_text"),
        "unit",
    )


def find_unkeyed_rows(raw: DataFrame) -> DataFrame:
    """Return the unmodified raw rows with an incomplete sample key, listing the null key columns in `lacking`."""
    null_keys_sql = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in SAMPLE_KEY
    )
    readings = typed(raw.withColumn("_raw", F.struct("*")))
    return readings.filter(f"NOT ({HAS_SAMPLE_KEY})").selectExpr(
        "_raw.*", f"array_compact(array({null_keys_sql})) AS lacking"
    )
