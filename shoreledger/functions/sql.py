"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable


def literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str]) -> str:
    """Format `values` as a comma-separated list of SQL string literals."""
    return ", ".join(map(literal, values))


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`. Spark has no subexpression elimination inside lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def zip_to_map(keys: str, values: str) -> str:
    """Zip two arrays into a map, truncating to the shorter array. Duplicate keys keep the last value."""
    paired_values = f"slice({values}, 1, size(_keys))"
    is_last_occurrence = (
        "NOT array_contains(slice(_keys, _at + 2, size(_keys)), _keys[_at])"
    )
    return let(
        "_keys",
        f"slice({keys}, 1, array_size({values}))",
        f"""IF(size(array_distinct(_keys)) = size(_keys),
               map_from_arrays(_keys, {paired_values}),
               map_from_entries(filter(arrays_zip(_keys, {paired_values}), (_entry, _at) -> {is_last_occurrence})))""",
    )
