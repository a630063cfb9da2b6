"""Helpers for comparing query results as multisets of rows."""

import math
from datetime import datetime, timezone

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as plain Python values, with timestamps in UTC and maps as dicts."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and floating-point rounding errors."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _values_match(
            left, right
        ), f"got\n  {left}\nbut expected\n  {right}\n({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus rows: {actual_rows[len(expected_rows):][:3]}, missing rows: {expected_rows[len(actual_rows):][:3]}"


def _sort_key(row: dict) -> tuple:
    """Return a sort key that uses floats only as tiebreakers, since they are inexact."""
    values = [_normalize_value(value) for _, value in sorted(row.items())]
    return repr([value for value in values if not isinstance(value, float)]), repr(
        values
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return sorted(value.items()) if isinstance(value, dict) else value


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(one) and math.isnan(other)
        )
    if isinstance(one, dict) and isinstance(other, dict):
        return one.keys() == other.keys() and all(
            _values_match(one[key], other[key]) for key in one
        )
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return one == other
