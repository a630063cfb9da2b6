"""Tests that every exact query matches its reference SQL or pure-Python reference implementation."""

from pathlib import Path

import pytest

from shoreledger.queries.catalog import all_queries
from shoreledger.queries.statements import has_statement, build_statement
from tests.by_hand import exports, facilities, reports, stations
from tests.support.compare import assert_same_rows
from tests.support.tables import run_sql

QUERIES = all_queries()
REFERENCE_IMPLEMENTATIONS = {
    name: function
    for module in (exports, facilities, reports, stations)
    for name, function in vars(module).items()
    if name in QUERIES
}

# These have no exact expected result; `test_estimates` and `test_models` check their error bounds.
APPROXIMATE_QUERIES = {
    "approx_value_quantiles",
    "approx_station_coverage",
    "readings_review_sample",
}


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []


@pytest.mark.parametrize("name", list(filter(has_statement, QUERIES)))
def test_query_matches_sql_reference(spark, tables, name):
    expected = run_sql(build_statement(name), tables)
    assert expected
    assert_same_rows(QUERIES[name](spark, tables), expected)


@pytest.mark.parametrize("name", list(REFERENCE_IMPLEMENTATIONS))
def test_query_matches_python_reference(spark, tables, name):
    expected = REFERENCE_IMPLEMENTATIONS[name](tables)
    assert_same_rows(QUERIES[name](spark, tables).select(*expected[0]), expected)
