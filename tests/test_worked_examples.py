"""Query tests on small synthetic inputs, with expected results derived by hand from each query's requirements."""

import math
from datetime import date, timedelta

import pytest

from shoreledger.queries.catalog import all_queries
from shoreledger.sources import schemas
from tests.support.awkward import csv_bytes, table, zip_bytes
from tests.support.compare import collect_rows
from tests.support.tables import utc, write_table

SANCTIONS = "Procedimientos Sancionatorios"
MEASURES = "Medidas Provisionales"
BASE_SAMPLE = dict(water_body="BRUMALDE", matrix="AGUA", station="S", analyte="Cobre")
BASE_LAB_RESULT = BASE_SAMPLE | dict(date_text="1-2-2020", value_text="1,5", unit="u")


@pytest.fixture
def query(spark, tmp_path):
    """Return a query runner that takes tables by keyword, assigns row IDs from 1 and returns sorted result tuples."""

    def run_query(query_name: str, columns: str, **tables: list[dict]) -> list[tuple]:
        for table_name, rows in tables.items():
            spec = getattr(schemas, table_name.upper())
            id_type = int if spec.columns[spec.id_column] == "bigint" else str
            write_table(
                tmp_path,
                spec,
                [
                    {spec.id_column: id_type(n)} | row
                    for n, row in enumerate(rows, start=1)
                ],
            )
        result_df = all_queries()[query_name](spark, str(tmp_path)).select(
            *columns.split()
        )
        return sorted(
            (tuple(row.values()) for row in collect_rows(result_df)), key=repr
        )

    return run_query


def june(day: int, *time_parts: int):
    return utc(2026, 6, day, *time_parts)


def make_sync_runs(source: str, *outcomes: int | str) -> list[dict]:
    """Build daily sync runs from June 1. An int outcome is a success's row count; a str is a failure's error text."""
    return [
        dict(sync_source=source, started_at=june(day), finished_at=june(day, 1))
        | dict(run_status="failed" if isinstance(outcome, str) else "success")
        | {"error_text" if isinstance(outcome, str) else "rows_written": outcome}
        for day, outcome in enumerate(outcomes, start=1)
    ]


def make_event(
    facility_id: str, case_ref: str, day: int = 1, status: str = "Abierto", **overrides
) -> dict:
    defaults = dict(
        facility_id=facility_id,
        section_label=SANCTIONS,
        case_ref=case_ref,
        case_status=status,
        scraped_at=june(day),
    )
    return defaults | overrides


def make_daily_readings(*values: float | None, **overrides) -> list[dict]:
    """Build one published reading per day, starting on 2020-01-01."""
    return [
        BASE_SAMPLE
        | dict(sample_date=date(2020, 1, day), measured=value, unit="u")
        | overrides
        for day, value in enumerate(values, 1)
    ]


def limit(value: float, **overrides) -> dict:
    return dict(matrix="AGUA", analyte="Cobre", unit="u", limit_value=value) | overrides


def test_staleness_threshold_is_a_month_for_readings_and_a_week_otherwise(query):
    sync_runs = (
        make_sync_runs("readings:a", "old", 5, "x", "y")
        + make_sync_runs("facilities:a", 7)
        + make_sync_runs("facilities:b", "z")
    )
    assert query(
        "sync_freshness",
        "sync_source last_rows_written failures_since last_error is_stale",
        sync_runs=sync_runs,
    ) == [
        ("facilities:a", 7, 0, None, True),
        ("facilities:b", None, 1, "z", True),
        ("readings:a", 5, 2, "y", False),
    ]


def test_failure_streak_ends_at_next_success(query):
    columns = "first_run_id n_failures first_error recovered_at outage_seconds"
    assert query(
        "sync_failure_streaks",
        columns,
        sync_runs=make_sync_runs("a", 1, "x", "y", 1, "z"),
    ) == [
        (2, 2, "x", june(4), 172_800),
        (5, 1, "z", None, None),
    ]


def test_silent_breaks_flag_row_counts_below_half_the_median_of_five_successes(query):
    sync_runs = make_sync_runs("a", 0, 100, 100, "x", 900, 100, 50, 49, 0)
    assert query(
        "sync_silent_breaks", "run_id usual_rows symptom", sync_runs=sync_runs
    ) == [(8, 100, "shrunk"), (9, 100, "empty")]


def test_reverted_status_creates_new_version(query):
    events = [
        make_event("f", "R", day, status)
        for day, status in [(22, "A"), (1, "A"), (8, "A"), (15, "A"), (15, "B")]
    ]
    assert query(
        "case_status_history",
        "version_no case_status valid_from valid_to n_sightings",
        facility_events=events,
    ) == [
        (1, "A", june(1), june(15), 2),
        (2, "B", june(15), june(22), 1),
        (3, "A", june(22), None, 1),
    ]


def test_detects_vanished_case_even_when_facility_has_no_remaining_cases(query):
    events = [
        make_event("1", "stays", 1),
        make_event("1", "stays", 8),
        make_event("1", "goes", 1, "Cerrado"),
        make_event("2", "only", 1),
    ]
    facilities = [dict(last_scraped_at=june(8, 2))] * 2
    assert query(
        "vanished_cases",
        "case_ref was_open facility_last_seen",
        facility_events=events,
        facilities=facilities,
    ) == [
        ("goes", False, june(8)),
        ("only", True, june(8, 2)),
    ]


def test_owners_are_ranked_by_distinct_cases_and_share_tied_ranks(query):
    facilities = [dict(owner_name=owner, commune="C") for owner in "AABCD"]
    events = [make_event(*pair) for pair in ["1x", "1x", "2x", "3x", "3y", "4x"]] + [
        make_event("5", "x", section_label=MEASURES)
    ]
    columns = "owner_name owner_rank n_facilities n_cases fraction"
    assert query(
        "owner_sanction_ranking", columns, facilities=facilities, facility_events=events
    ) == [
        ("A", 1, 2, 2, 0.4),
        ("B", 1, 1, 2, 0.4),
        ("C", 3, 1, 1, 0.2),
    ]


def test_change_preview_lists_new_revised_and_withdrawn_readings(query):
    published = make_daily_readings(
        1.5, 9.0, 1.5, coord_source="unresolved", n_source_rows=1
    ) + make_daily_readings(1.0, water_body="LAGO")
    raw = [BASE_LAB_RESULT | dict(date_text=f"{day}-1-2020") for day in (1, 2, 4)]
    columns = "sample_date outcome changed_columns"
    assert query(
        "publish_change_preview",
        columns,
        raw_readings=raw,
        published_readings=published,
    ) == [
        (date(2020, 1, 2), "revised", ["measured"]),
        (date(2020, 1, 3), "withdrawn", []),
        (date(2020, 1, 4), "new", []),
    ]


def test_undated_reports_are_duplicates_only_if_submitted_close_in_time(query):
    undated = [
        dict(notes="a", created_at=june(1) + timedelta(minutes=n))
        for n in (50, 50, 110, 171)
    ]
    dated = [
        dict(notes="a", happened_at=june(1), created_at=june(day)) for day in (20, 2)
    ]
    assert query(
        "report_double_submissions",
        "report_id original_id n_copies",
        community_reports=undated + dated,
    ) == [
        ("2", "1", 3),
        ("3", "1", 3),
        ("5", "6", 2),
    ]


def test_station_coordinates_are_canonical_only_when_readings_agree(query):
    station_lats = [
        ("agree", "-33"),
        ("agree", "-33"),
        ("differ", "-33"),
        ("differ", "-40"),
    ]
    raw = [
        BASE_LAB_RESULT | dict(station=station, lat_text=lat, lon_text="-71")
        for station, lat in station_lats
    ]
    assert query("readings_clean_strict", "station coord_source", raw_readings=raw) == [
        ("agree", "station_canonical"),
        ("differ", "row_reported_unverified"),
    ]


def test_parse_failures_are_classified_even_with_null_analyte(query):
    raw = [
        BASE_LAB_RESULT | dict(value_text=text)
        for text in ("1", "<0,1", "1.080.466", "NA")
    ] + [dict(value_text="5d")]
    columns = "analyte n_results n_missing n_digit_groups n_below_limit n_other"
    assert query("value_failure_causes", columns, raw_readings=raw) == [
        ("Cobre", 4, 1, 1, 1, 0),
        (None, 1, 0, 0, 0, 1),
    ]


def test_invalid_coordinates_are_recovered_only_from_same_station(query):
    station_lats = [
        ("a", "-33"),
        ("a", "-3.300.000"),
        ("a", None),
        ("b", "33"),
        ("c", "-34"),
    ]
    raw = [
        BASE_LAB_RESULT | dict(station=station, lat_text=lat, lon_text="-71")
        for station, lat in station_lats
    ]
    columns = "n_stations n_affected n_recovered rows_recovered rows_unresolved"
    assert query("coordinate_recovery", columns, raw_readings=raw) == [(3, 2, 1, 2, 1)]


def test_unknown_payload_keys_are_ignored_in_well_formed_json(query):
    payloads = [
        '{"notes":"x","extra":{"a":1,"a":2}}',
        '{"notes":{"a":1,"a":2}}',
        '{"notes":"x","extra":{"a":}}',
    ]
    requests = [
        dict(http_method="POST", received_at=june(1), payload=payload)
        for payload in payloads
    ]
    assert query(
        "report_submission_check",
        "submission_id verdict",
        report_submissions=requests,
        community_reports=[],
    ) == [
        (1, "accepted"),
        (2, "invalid"),
        (3, "malformed"),
    ]


def test_markup_in_html_attribute_values_is_ignored(query):
    fragments = [
        "<table></table>",
        "</div>",
        "<!--",
        "<h3>Ayuda</h3>",
        "<script>",
        "<div id='titular'>",
    ]
    table_html = table(["A"], [["1"]])
    pages = [
        dict(
            html=f'<a title="{fragment}"></a><h2>Planta</h2><div id="titular"><span title="{fragment}">?</span>{table_html}</div>'
        )
        for fragment in fragments
    ]
    sections = query(
        "facility_section_status",
        "section_id facility_name n_rows note",
        facility_pages=pages,
    )
    assert [row for row in sections if row[0] == "titular"] == [
        ("titular", "Planta", 1, None)
    ] * len(fragments)


def test_notices_list_skipped_files_unnamed_stations_and_watched_sites(query):
    lab_results = [dict(water_body="Mirquén", station="a", place_name="NA")] * 2 + [
        dict(water_body="X", station="b")
    ]
    archive = zip_bytes(
        ("z.csv", csv_bytes(lab_results)),
        ("d/a.csv", csv_bytes([dict(water_body="SALTRAVA")])),
    )
    files = [dict(file_name="a.zip", received_at=june(1), file_bytes=archive)]
    assert query(
        "cleaning_run_notices", "notice file_id subject n_records", export_files=files
    ) == [
        ("nameless_station", None, "a", 2),
        ("skipped_csv", 1, "d/a.csv", None),
        ("watched_site", None, "Mirquén", 2),
        ("watched_site_absent", None, "saltrava", 0),
    ]


def test_exceedance_period_uses_strictest_limit_and_ends_at_next_compliant_reading(
    query,
):
    limits = [
        limit(4.0),
        limit(
            2.0,
            water_body="BRUMALDE",
            valid_from=date(2020, 1, 4),
            valid_to=date(2020, 1, 4),
        ),
        limit(0.0),
    ]
    columns = (
        "first_date last_date n_readings peak_ratio peak_date limit_id cleared_date"
    )
    published = make_daily_readings(4.0, 6.0, None, 6.0, 12.0, 3.0, 5.0)
    dates = [None, *(date(2020, 1, n) for n in range(1, 8))]
    assert query(
        "reading_limit_exceedances",
        columns,
        published_readings=published,
        quality_limits=limits,
    ) == [
        (dates[2], dates[5], 3, 3.0, dates[4], 2, dates[6]),
        (dates[7], dates[7], 1, 1.25, dates[7], 1, None),
    ]


def test_quality_index_combines_scope_frequency_and_amplitude(query):
    published = (
        make_daily_readings(1.0, 5.0)
        + make_daily_readings(1.0, 1.0, analyte="Zinc")
        + make_daily_readings(1.0, water_body="LAGO")
    )
    tables = dict(
        published_readings=published,
        quality_limits=[limit(1.0), limit(1.0, analyte="Zinc")],
    )
    assert query(
        "water_quality_index", "water_body mean_excess quality_index", **tables
    ) == [
        ("BRUMALDE", 1.0, pytest.approx(100 - 100 * math.sqrt(0.1875))),
        ("LAGO", 0.0, 100.0),
    ]


def test_followup_counts_cases_from_exceedance_start_to_a_year_after_its_end(query):
    station_lats = dict(near=-33.0, quiet=-34.0, far=-35.0, lost=None)
    published = [
        row
        for station, lat in station_lats.items()
        for row in make_daily_readings(9.0, station=station, lat=lat, lon=-71.0)
    ]
    start_dates = dict(
        early="31-12-2019", b="1-1-2020", a="31-12-2020", late="1-1-2021", vague="2020"
    )
    tables = dict(
        published_readings=published,
        quality_limits=[limit(1.0)],
        facilities=[dict(lat=-33.01, lon=-71.0), dict(lat=-34.01, lon=-71.0)],
        facility_events=[
            make_event("1", ref, raw_json=f'{{"Fecha Inicio": "{text}"}}')
            for ref, text in start_dates.items()
        ]
        * 2,
    )
    assert query(
        "exceedance_enforcement_followup",
        "station facility_id n_cases case_ref outcome",
        **tables,
    ) == [
        ("far", None, 0, None, "no_facility"),
        ("lost", None, 0, None, "unlocated"),
        ("near", "1", 2, "b", "case_followed"),
        ("quiet", "2", 0, None, "no_case"),
    ]


def test_missed_reports_are_counted_through_last_complete_quarter(query):
    rows = [
        [text, "Trimestral"]
        for text in ("15-2-2025", "31-3-2025", "1-1-2026", "1-4-2026", "2025")
    ] + [["?", "Anual"]]
    page = dict(
        url="u",
        fetched_at=june(1),
        html=f'<div id="seguimientos">{table(["Fecha Informe", "Frecuencia"], rows)}</div>',
    )
    columns = (
        "frequency permit n_reports n_undated last_report n_due n_missed longest_lapse"
    )
    assert query("monitoring_report_lapses", columns, facility_pages=[page]) == [
        ("Anual", "", 1, 1, None, None, None, None),
        ("Trimestral", "", 5, 1, date(2026, 4, 1), 5, 3, 3),
    ]


def test_water_bodies_match_by_name_or_station_code_but_not_transitively(query):
    locations = [
        ("Bahía", "1", "-33"),
        ("BAHIA ", "2", "-33,2"),
        ("Lago", "2", "-40"),
        ("Lago", "3", None),
        ("Río", "3", None),
    ]
    raw = [
        dict(water_body=body, station=station, lat_text=lat, lon_text="-71")
        for body, station, lat in locations
    ]
    assert query(
        "water_body_overlaps",
        "body_a body_b same_name stations_b shared_stations verdict",
        raw_readings=raw,
    ) == [
        ("BAHIA ", "Bahía", True, 1, 0, "same_place"),
        ("BAHIA ", "Lago", False, 2, 1, "apart"),
        ("Lago", "Río", False, 1, 1, "unlocated"),
    ]
