"""Test that every query handles empty tables and rows with only the required columns populated."""

import pytest

from shoreledger.queries.statements import has_statement, build_statement
from shoreledger.sources import schemas
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import run_sql, utc, write_table
from tests.test_query_results import REFERENCE_IMPLEMENTATIONS, QUERIES

NOON = utc(2026, 6, 1, 12)

# Values for each table's required columns, in addition to the default ID set by the fixture.
MINIMAL_ROWS = [
    (schemas.RAW_READINGS, {}),
    (schemas.EXPORT_FILES, dict(file_name="a.zip", received_at=NOON)),
    (
        schemas.PUBLISHED_READINGS,
        dict(
            water_body="B",
            matrix="M",
            station="S",
            analyte="A",
            sample_date=NOON.date(),
        ),
    ),
    (schemas.LISTING_PAGES, dict(crawl_id=1, page_no=1, fetched_at=NOON)),
    (schemas.FACILITY_PAGES, dict(crawl_id=1, url="1", fetched_at=NOON)),
    (schemas.FACILITIES, dict(facility_id="1")),
    (schemas.FACILITY_EVENTS, {}),
    (schemas.COMMUNITY_REPORTS, dict(report_id="1")),
    (schemas.REPORT_SUBMISSIONS, dict(received_at=NOON, http_method="POST")),
    (schemas.SYNC_RUNS, {}),
    (schemas.QUALITY_LIMITS, {}),
]


@pytest.fixture(scope="module", params=[0, 1], ids=["no rows", "bare rows"])
def barren_tables(request, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("barren")
    for spec, row in MINIMAL_ROWS:
        write_table(tables_dir, spec, [{spec.id_column: 1} | row] * request.param)
    return str(tables_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_and_minimal_tables(spark, barren_tables, name):
    result_df = QUERIES[name](spark, barren_tables)
    if has_statement(name):
        assert_same_rows(result_df, run_sql(build_statement(name), barren_tables))
    elif name in REFERENCE_IMPLEMENTATIONS:
        expected = REFERENCE_IMPLEMENTATIONS[name](barren_tables)
        assert_same_rows(
            result_df.select(*expected[0]) if expected else result_df, expected
        )
    else:
        assert all(None not in row.values() for row in collect_rows(result_df))
