"""Parse saved facility detail pages into sections, events and plain-text summaries.

Extraction needs no shuffle. Rows are maps keyed by header text, so no data is lost when the register changes its
columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoreledger.functions import markup
from shoreledger.functions.sql import let, literal, literals
from shoreledger.operators.columns import with_column_once
from shoreledger.operators.groups import aggregate_by

HOLDERS = "titular"
PERMITS = "instrumentos-aplicables"
MONITORING = "seguimientos"
SANCTION_PROCEDURES = "procedimientos-sancionatorios"
INSPECTIONS = "fiscalizaciones"
INTERIM_MEASURES = "medidas-provisionales"

# Maps each section's div id to its label, in page order.
SECTION_LABELS = {
    HOLDERS: "Titular",
    PERMITS: "Instrumentos Aplicables",
    SANCTION_PROCEDURES: "Procedimientos Sancionatorios",
    "sanciones": "Sanciones",
    INSPECTIONS: "Fiscalizaciones",
    INTERIM_MEASURES: "Medidas Provisionales",
    "requerimiento-ingreso": "Requerimientos de Ingreso",
    MONITORING: "Seguimiento Ambiental",
}
ALL_SECTIONS = tuple(SECTION_LABELS)

# The sections whose rows are cases, and are stored as events.
CASE_SECTIONS = (SANCTION_PROCEDURES, INSPECTIONS, INTERIM_MEASURES)

SECTION_NOT_FOUND = "section not found on this page"

# SQL for the distinct environmental components covered by the monitoring report in `cells`.
REPORT_COMPONENTS = """array_distinct(array_remove(
    transform(split(coalesce(cells['SubComponente Ambiental'], ''), ';'), piece -> trim(piece)), ''))"""

_MAX_PERMITS_LISTED = 3

_PAGE = markup.normalize_html("coalesce(html, '')")
_HEADING = markup.visible_text(markup.first_heading(_PAGE))

# SQL for the number of known sections present in `html`.
SECTION_COUNT = f"size(filter({markup.elements_by_id(_PAGE, 'div', ALL_SECTIONS)}, found -> found IS NOT NULL))"

# SQL for a section's content. Expects its HTML in `section` and its first table in `grid`.
_SECTION_TABLE = markup.first_element("section", "table")
_ROWS = f"IF(grid IS NULL, array(), {markup.table_rows_as_maps('grid')})"
_NOTE = f"""CASE WHEN section IS NULL THEN {literal(SECTION_NOT_FOUND)}
                 WHEN grid IS NULL THEN {markup.visible_text("section")} END"""


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest fetch with non-null HTML for each URL. Ids are selected first to avoid sorting page content."""
    latest_ids = aggregate_by(
        pages.filter("html IS NOT NULL"),
        ["url"],
        page_id="max((fetched_at, page_id)).page_id",
    )
    return pages.join(latest_ids.select("page_id"), "page_id", "left_semi")


def parse_sections(
    pages: DataFrame, section_ids: Sequence[str] = ALL_SECTIONS
) -> DataFrame:
    """Return one row per page and section, with the page's `facility_name`.

    A section with a table has `headers` and `rows`. Otherwise it has no rows and a `note` holding its visible text, or
    a not-found message if the section is missing. Unused columns are pruned and never computed.
    """
    sections = pages.selectExpr("*", f"{_HEADING} AS facility_name").selectExpr(
        "page_id",
        "url",
        "fetched_at",
        "facility_name",
        f"posexplode({_page_sections_sql(section_ids)}) AS (at, section)",
    )
    return with_column_once(sections, "grid", _SECTION_TABLE).selectExpr(
        "page_id",
        "url",
        "fetched_at",
        "facility_name",
        f"array({literals(section_ids)})[at] AS section_id",
        "grid IS NOT NULL AS has_table",
        f"{markup.header_texts('grid')} AS headers",
        f"{_ROWS} AS rows",
        f"coalesce(array_size({markup.body_rows('grid')}), 0) AS n_rows",
        f"{_NOTE} AS note",
    )


def parse_section_rows(
    pages: DataFrame, section_ids: Sequence[str] = ALL_SECTIONS
) -> DataFrame:
    """Explode the section tables into rows, each with `cells` keyed by header and a 1-based `row_pos`."""
    # Use an outer explode: for an inner one Spark adds a non-empty filter, which would parse each table three times.
    rows = parse_sections(pages, section_ids).selectExpr(
        "*", "posexplode_outer(rows) AS (place, cells)"
    )
    return rows.filter("place IS NOT NULL").selectExpr(
        "page_id", "url", "fetched_at", "section_id", "place + 1 AS row_pos", "cells"
    )


def convert_to_events(section_rows: DataFrame) -> DataFrame:
    """Convert case rows from `parse_section_rows` to events, passing through `page_id` and any extra columns.

    `event_date` stays null. The register's date formats vary, so dates are left as text until the formats have been
    profiled.
    """
    labels = literals(
        text
        for section_id in CASE_SECTIONS
        for text in (section_id, SECTION_LABELS[section_id])
    )
    return section_rows.filter(f"section_id IN ({literals(CASE_SECTIONS)})").selectExpr(
        *(
            name
            for name in section_rows.columns
            if name not in ("url", "fetched_at", "section_id", "row_pos", "cells")
        ),
        f"map({labels})[section_id] AS section_label",
        "row_pos",
        "url AS facility_id",
        "coalesce(nullif(cells['Rol'], ''), cells['Expediente']) AS case_ref",
        "date(NULL) AS event_date",
        "cells['Estado'] AS case_status",
        "cells",
        "fetched_at AS scraped_at",
    )


def extract_events(pages: DataFrame) -> DataFrame:
    """Extract the sanction procedures, inspections and interim measures from every page."""
    return convert_to_events(parse_section_rows(pages, CASE_SECTIONS))


def build_documents(
    pages: DataFrame, section_ids: Sequence[str] = ALL_SECTIONS
) -> DataFrame:
    """Return one row per page with its `facility_name`, its `sections` keyed by id, and the derived `summary_lines`."""
    section_struct = let(
        "grid", _SECTION_TABLE, f"struct({_ROWS} AS rows, {_NOTE} AS note)"
    )
    section_array = (
        f"transform({_page_sections_sql(section_ids)}, section -> {section_struct})"
    )
    sections_by_id = f"map_from_arrays(array({literals(section_ids)}), {section_array})"
    lines = f"concat({_sanction_lines_sql()}, array({_monitoring_line_sql()}, {_permit_line_sql()}))"
    return with_column_once(pages, "sections", sections_by_id).selectExpr(
        "page_id",
        "url",
        "fetched_at",
        f"{_HEADING} AS facility_name",
        "sections",
        f"filter({lines}, line -> line <> '') AS summary_lines",
    )


def build_text_summaries(pages: DataFrame) -> DataFrame:
    """Summarize each page's sanction procedures, monitoring and permits, using the register's values verbatim."""
    return build_documents(pages, (SANCTION_PROCEDURES, MONITORING, PERMITS)).select(
        "page_id", "url", "summary_lines"
    )


def _page_sections_sql(section_ids: Sequence[str]) -> str:
    return markup.elements_by_id(_PAGE, "div", section_ids)


def _sanction_lines_sql() -> str:
    section = f"sections['{SANCTION_PROCEDURES}']"
    values = ", ".join(
        f"coalesce(cells['{header}'], '?')"
        for header in ("Rol", "Fecha Inicio", "Estado")
    )
    line = f"format_string('Sanction procedure %s (started %s): %s', {values})"
    return f"array_append(transform({section}.rows, cells -> {line}), {section}.note)"


def _monitoring_line_sql() -> str:
    rows = f"sections['{MONITORING}'].rows"
    components = f"sort_array(array_distinct(flatten(transform({rows}, cells -> {REPORT_COMPONENTS}))))"
    return f"concat(nullif(size({rows}), 0), ' monitoring reports on file, covering: ', array_join({components}, ', '))"


def _permit_line_sql() -> str:
    rows = f"sections['{PERMITS}'].rows"
    permit_names = let(
        "names",
        f"filter(transform({rows}, cells -> cells['Nombre']), name -> name <> '')",
        f"array_join(slice(names, 1, {_MAX_PERMITS_LISTED}), '; ') || IF(size(names) > {_MAX_PERMITS_LISTED}, '...', '')",
    )
    return f"concat(nullif(size({rows}), 0), ' applicable permits/RCAs on file, including: ', {permit_names})"
