"""Schemas and keys of the input tables and store tables."""

from collections.abc import Iterable
from dataclasses import dataclass

# Maps each raw lab result column to its header in the source export.
SOURCE_HEADERS = {
    "water_body": "Cuerpo.de.Agua",
    "matrix": "MATRIZ",
    "station": "Estación",
    "place_name": "TOPONIMO",
    "analyte": "Parámetro",
    "date_text": "Fecha.de.Muestreo",
    "value_text": "VALOR Corregida",
    "unit": "UNIDAD Corregida",
    "lat_text": "Coordenada.Y",
    "lon_text": "Coordenada.X",
    "year_text": "AÑO",
    "semester": "Semestre",
    "laboratory": "Laboratorio",
    "criterion": "CRITERIO",
}
RAW_COLUMNS = tuple(SOURCE_HEADERS)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], input_name: str
) -> None:
    """Raise MissingColumnsError if any required column is missing. `input_name` identifies the input in the message."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks the columns {', '.join(missing)}"
        )


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema (column name to Spark type) and unique key.

    Set `sorted_by` to a column often used in point lookups. The store sorts on it to enable data skipping.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...]
    sorted_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def id_column(self) -> str:
        """The name of the first column, which is the primary key in input tables."""
        return next(iter(self.columns))


RAW_READINGS = TableSpec(
    "raw_readings",
    {"row_no": "bigint", **dict.fromkeys(RAW_COLUMNS, "string")},
    ("row_no",),
)

EXPORT_FILES = TableSpec(
    "export_files",
    dict(
        file_id="bigint",
        file_name="string",
        received_at="timestamp",
        file_bytes="binary",
    ),
    key=("file_id",),
)

LISTING_PAGES = TableSpec(
    "listing_pages",
    dict(
        page_id="bigint",
        crawl_id="bigint",
        page_no="int",
        fetched_at="timestamp",
        html="string",
    ),
    key=("page_id",),
)

FACILITY_PAGES = TableSpec(
    "facility_pages",
    dict(
        page_id="bigint",
        crawl_id="bigint",
        url="string",
        fetched_at="timestamp",
        html="string",
    ),
    key=("page_id",),
)

REPORT_SUBMISSIONS = TableSpec(
    "report_submissions",
    dict(
        submission_id="bigint",
        received_at="timestamp",
        http_method="string",
        payload="string",
    ),
    key=("submission_id",),
)

# The key excludes `matrix`, so two matrices sampled on the same visit collide on one key.
PUBLISHED_READINGS = TableSpec(
    "published_readings",
    dict(
        reading_id="bigint",
        water_body="string",
        matrix="string",
        station="string",
        analyte="string",
        sample_date="date",
        measured="double",
        unit="string",
        lat="double",
        lon="double",
        coord_source="string",
        sample_year="int",
        semester="string",
        laboratory="string",
        n_source_rows="int",
        synced_at="timestamp",
    ),
    key=("water_body", "station", "analyte", "sample_date"),
)

FACILITIES = TableSpec(
    "facilities",
    dict(
        facility_id="string",
        owner_name="string",
        commune="string",
        detail_url="string",
        lat="double",
        lon="double",
        last_scraped_at="timestamp",
    ),
    key=("facility_id",),
)

FACILITY_EVENTS = TableSpec(
    "facility_events",
    dict(
        event_id="bigint",
        facility_id="string",
        section_label="string",
        case_ref="string",
        event_date="date",
        case_status="string",
        raw_json="string",
        scraped_at="timestamp",
    ),
    key=("event_id",),
)

COMMUNITY_REPORTS = TableSpec(
    "community_reports",
    dict(
        report_id="string",
        happened_at="timestamp",
        report_type="string",
        notes="string",
        reporter_name="string",
        lat="double",
        lon="double",
        told_authority="boolean",
        created_at="timestamp",
    ),
    key=("report_id",),
    sorted_by="report_id",
)

SYNC_RUNS = TableSpec(
    "sync_runs",
    dict(
        run_id="bigint",
        sync_source="string",
        started_at="timestamp",
        finished_at="timestamp",
        run_status="string",
        rows_written="int",
        error_text="string",
    ),
    key=("run_id",),
)

# One row per version of a legal upper limit. A null water body applies nationwide, and a null date is open-ended.
QUALITY_LIMITS = TableSpec(
    "quality_limits",
    dict(
        limit_id="bigint",
        water_body="string",
        matrix="string",
        analyte="string",
        unit="string",
        limit_value="double",
        valid_from="date",
        valid_to="date",
    ),
    key=("limit_id",),
)

# The run log is for operators only; all other store tables are public.
PUBLIC_TABLES = (PUBLISHED_READINGS, FACILITIES, FACILITY_EVENTS, COMMUNITY_REPORTS)
STORE_TABLES = (*PUBLIC_TABLES, SYNC_RUNS)
