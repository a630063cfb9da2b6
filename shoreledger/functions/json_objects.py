"""SQL expressions for JSON objects whose keys are not known in advance."""

from collections.abc import Iterable

from shoreledger.functions.sql import let, zip_to_map

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

_VARIANT_TYPES = {
    "string": "^STRING",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
    "boolean": "^BOOLEAN",
}


def parse_as_map(text: str, value_type: str = "variant") -> str:
    """Parse exactly one complete JSON object into a map, or return null. Duplicate keys keep the last value.

    'variant' preserves value types but cannot hold a nested object with duplicate keys. 'string' accepts any value.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped in an array and
    followed by a sentinel containing its hash. The sentinel is the second item only if there is no trailing content.
    """
    with_sentinel = f"""concat('[', {text}, ',{{"seal":', xxhash64({text}), '}}]')"""
    is_single_object = f"size(_items) = 2 AND try_cast(try_element_at(get(_items, 1), 'seal') AS bigint) = xxhash64({text})"
    return let(
        "_items",
        f"from_json({with_sentinel}, 'array<map<string, {value_type}>>', {_STRICT_JSON_OPTIONS})",
        f"IF({is_single_object}, {zip_to_map('map_keys(_items[0])', 'map_values(_items[0])')}, NULL)",
    )


def parse_as_struct(text: str, field_names: Iterable[str]) -> str:
    """Parse the given JSON fields into a struct of variants. Other fields are skipped regardless of content."""
    return f"from_json({text}, '{', '.join(f'{name} variant' for name in field_names)}', {_STRICT_JSON_OPTIONS})"


def cast_variant(value: str, data_type: str) -> str:
    """Cast a variant to 'string', 'double' or 'boolean', or return null if its JSON type does not match."""
    return f"IF(schema_of_variant({value}) RLIKE '{_VARIANT_TYPES[data_type]}', CAST({value} AS {data_type}), NULL)"


def to_canonical_json(map_expr: str) -> str:
    """Serialize a map to JSON with sorted keys, so that equal maps produce identical strings."""
    sorted_entries = (
        f"transform(sort_array(map_keys({map_expr})), _key -> (_key, {map_expr}[_key]))"
    )
    return f"to_json(map_from_entries({sorted_entries}))"
