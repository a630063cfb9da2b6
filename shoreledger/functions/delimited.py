"""SQL expressions that split a column of CSV text into records and fields.

Spark's CSV reader needs the same dialect and column order for all files; these expressions let both vary per file.
A quote escapes separators and line breaks only when it opens a field. Inside it, a doubled quote is a literal quote.
"""

from shoreledger.functions.sql import literal

_QUOTED_CONTENT = '(?:[^"]++|"")*+'


def split_records(text: str, separator: str) -> str:
    """Split CSV text into an array of records without line endings (LF or CRLF), skipping blank lines."""
    field_pattern = rf'(?:"{_QUOTED_CONTENT}"?)?+(?:[^{separator}\r\n]++|\r(?!\n))*+'
    record_pattern = rf"({field_pattern}(?:{separator}{field_pattern})*+)(?:\r?\n|\z)"
    return f"array_remove(regexp_extract_all({text}, {literal(record_pattern)}, 1), '')"


def split_fields(record: str, separator: str) -> str:
    """Split a record into an array of fields, preserving quotes."""
    field_pattern = f'{separator}((?:"{_QUOTED_CONTENT}"?)?+[^{separator}]*+)'
    return f"regexp_extract_all(concat({literal(separator)}, {record}), {literal(field_pattern)}, 1)"


def unquote_field(field: str) -> str:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    pattern = literal(f'(?s)^"({_QUOTED_CONTENT})"?(.*)')
    content, suffix = (
        f"regexp_extract({field}, {pattern}, {group})" for group in (1, 2)
    )
    return f"""IF(startswith({field}, '"'), concat(replace({content}, '""', '"'), {suffix}), {field})"""


def ends_in_quotes(line: str, separator: str, starts_in_quotes: bool) -> str:
    """Check whether a line ends inside a quoted field, meaning the record continues on the next line."""
    closed_field = f'(?:"{_QUOTED_CONTENT}"|(?!"))[^{separator}]*+{separator}'
    pattern = literal(rf'^(?:{closed_field})*+"{_QUOTED_CONTENT}\z')
    normalized_line = f"""concat('"', {line})""" if starts_in_quotes else line
    return f"""IF(contains({line}, '"'), {normalized_line} RLIKE {pattern}, {starts_in_quotes})"""
