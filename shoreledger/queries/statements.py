"""Reference DuckDB SQL that defines the expected result of a query. It is not designed to scale.

A file in `sql/` can declare dependencies on other files with a comment line of the form `-- uses: one, another`.
"""

import re
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_statement(name: str) -> str:
    """Build a self-contained statement over the input tables from the named SQL file."""
    return with_dependencies(_text(name))


def has_statement(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def with_dependencies(sql: str) -> str:
    """Prepend all direct and transitive dependencies of `sql` as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{_text(name)})" for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def _resolve_dependencies(sql: str) -> list[str]:
    names = [name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")]
    return list(
        dict.fromkeys(
            dep for name in names for dep in [*_resolve_dependencies(_text(name)), name]
        )
    )


def _text(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
