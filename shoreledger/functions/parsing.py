"""Strict parsers for exported text. Values that do not match the expected format become null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoreledger.functions.sql import literals

# Missing-value markers written by spreadsheets and statistics packages.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Years outside this range are treated as typos.
FIRST_YEAR, LAST_YEAR = "1678", "2261"

# Spark's built-in cast would also accept '5d', '2f', 'inf' and hexadecimal floats.
_NUMBER = r"^\s*+[+-]?(?:\d++[.,]?\d*+|[.,]\d++)(?:[eE][+-]?\d++)?\s*+\z"
_DAY_MONTH_YEAR = r"^\d\d?-\d\d?-\d{4}\z"
_ISO_TIMESTAMP = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:[.,]\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


def null_if_missing(column_name: str) -> Column:
    """Replace empty strings and exact matches of a missing-value marker with null."""
    return F.expr(
        f"IF(`{column_name}` IN ({literals(MISSING_MARKERS)}), NULL, `{column_name}`)"
    )


def is_finite(number: Column | str) -> Column:
    """Check whether a double is neither infinite nor NaN. Null input returns null."""
    return F.abs(number) < math.inf


def parse_number(text: Column) -> Column:
    """Parse a finite number with a decimal comma or point. Thousands separators, as in '1.234,5', are rejected."""
    number = F.when(
        text.rlike(_NUMBER), _normalize_decimal_separator(text).try_cast("double")
    )
    # Modulo infinity preserves finite values and turns overflows into NaN, without parsing the text twice.
    return F.nanvl(number % math.inf, F.lit(None).cast("double"))


def parse_dmy_date(text: Column) -> Column:
    """Parse a valid day-month-year date such as '5-3-2019' or '05-03-2019'."""
    day = F.substring_index(text, "-", 1)
    year = F.substring_index(text, "-", -1)
    month = F.substring_index(F.substring_index(text, "-", 2), "-", -1)
    is_well_formed = text.rlike(_DAY_MONTH_YEAR) & year.between(FIRST_YEAR, LAST_YEAR)
    # Casting the reordered parts is twice as fast as using a date formatter.
    return F.when(is_well_formed, F.concat_ws("-", year, month, day).try_cast("date"))


def parse_year(text: Column) -> Column:
    """Parse a year of exactly four digits."""
    return F.when(text.rlike(r"^\d{4}\z"), text.try_cast("int"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a valid ISO 8601 timestamp. Seconds and a UTC offset are required so that it is unambiguous."""
    return F.when(
        text.rlike(_ISO_TIMESTAMP),
        _normalize_decimal_separator(text).try_cast("timestamp"),
    )


def _normalize_decimal_separator(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit("."))
