"""Event log transformations: deduplication, orphan detection, and backfilling dates from the raw JSON."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreledger.functions import json_objects
from shoreledger.functions.parsing import parse_dmy_date
from shoreledger.functions.sql import let
from shoreledger.operators.columns import with_column_once
from shoreledger.operators.groups import first_by, aggregate_by, with_group_aggregates
from shoreledger.operators.joins import skew_join

# Headers the register uses for a case's start date, in order of preference.
START_DATE_HEADERS = ("Fecha Inicio", "Fecha de Inicio")

# Header prefixes that identify date and year fields.
DATE_HEADER_PREFIXES = ("Fecha", "Año")

_RAW_PAIRS = json_objects.parse_as_map("raw_json")
_CANONICAL_RAW_JSON = let("pairs", _RAW_PAIRS, json_objects.to_canonical_json("pairs"))


def find_new_events(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first occurrence of each incoming event that is not already stored.

    Events are keyed by facility, section and full row content, ignoring column order, so a status change is a new event.
    """
    dedup_key = ["facility_id", "section_label", "content"]
    candidates = first_by(
        incoming.selectExpr(
            "*", f"{json_objects.to_canonical_json('cells')} AS content"
        ),
        dedup_key,
        ["scraped_at", "page_id", "row_pos"],
    )
    # Most stored rows are exact duplicates, so deduplicate before parsing any JSON.
    distinct_stored = stored.select(
        "facility_id", "section_label", "raw_json"
    ).distinct()
    stored_keys = with_column_once(
        distinct_stored, "content", _CANONICAL_RAW_JSON
    ).select(*dedup_key)
    return candidates.join(stored_keys, dedup_key, "left_anti").select(
        *incoming.columns
    )


def count_orphan_events(events: DataFrame, facilities: DataFrame) -> DataFrame:
    """Count events with no matching stored facility, per `origin` and facility id (including null)."""
    cases = aggregate_by(
        events,
        ["origin", "facility_id", "case_ref"],
        n_events="count(*)",
        last_seen="max(scraped_at)",
    )
    return aggregate_by(
        skew_join(
            cases, facilities.select("facility_id"), ["facility_id"], "left_anti"
        ),
        ["origin", "facility_id"],
        n_events="sum(n_events)",
        n_cases="count_if(case_ref <> '')",
        last_seen="max(last_seen)",
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the lowest id and its `raw_json`, the first and last seen times, and a copy count.

    JSON objects are duplicates if they have the same key-value pairs; any other text must match exactly.
    """
    key_cols = ["facility_id", "section_label", "case_ref", "case_status"]
    by_raw_json = aggregate_by(
        events,
        [*key_cols, "raw_json"],
        event_id="min(event_id)",
        event_date="max(event_date)",
        first_seen="min(scraped_at)",
        last_seen="max(scraped_at)",
        n_copies="count(*)",
    )
    return aggregate_by(
        by_raw_json.selectExpr(
            "*", f"coalesce({_CANONICAL_RAW_JSON}, raw_json) AS content"
        ),
        [*key_cols, "content"],
        event_id="min(event_id)",
        event_date="max(event_date)",
        raw_json="min_by(raw_json, event_id)",
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
        n_copies="sum(n_copies)",
    ).drop("content")


def profile_date_formats(events: DataFrame) -> DataFrame:
    """Return the format patterns, such as '99-99-9999', of each date field in the raw JSON, with their frequencies."""
    by_raw_json = aggregate_by(
        events.dropna(subset="section_label"),
        ["section_label", "raw_json"],
        n_rows="count(*)",
    )
    date_fields = by_raw_json.selectExpr(
        "section_label", "n_rows", f"explode({_RAW_PAIRS}) AS (field_name, value)"
    ).filter(
        " OR ".join(
            f"startswith(field_name, '{prefix}')" for prefix in DATE_HEADER_PREFIXES
        )
    )
    date_strings = date_fields.selectExpr(
        "*", f"{json_objects.cast_variant('value', 'string')} AS text"
    ).dropna(subset="text")
    patterns = aggregate_by(
        date_strings.selectExpr(
            "*",
            "regexp_replace(regexp_replace(text, '[0-9]', '9'), '[A-Za-z]', 'a') AS shape",
        ),
        ["section_label", "field_name", "shape"],
        n_values="sum(n_rows)",
        example="min(text)",
    )
    with_totals = with_group_aggregates(
        patterns, ["section_label", "field_name"], n_in_field="sum(n_values)"
    )
    return with_totals.selectExpr(
        *patterns.columns, "n_values / n_in_field AS fraction"
    )


def with_dates_filled(events: DataFrame) -> DataFrame:
    """Backfill null `event_date` values from the raw JSON, and add the source `date_text` and a `date_state`.

    Only hyphenated day-month-year dates are reliable enough to parse. The state is 'stored', 'absent', 'parsed' or
    'unparsed'.
    """
    candidates = ", ".join(f"pairs['{header}']" for header in START_DATE_HEADERS)
    start_date_sql = json_objects.cast_variant(f"coalesce({candidates})", "string")
    with_date_text = with_column_once(
        events, "date_text", let("pairs", _RAW_PAIRS, start_date_sql)
    )
    state = """CASE WHEN event_date IS NOT NULL THEN 'stored' WHEN coalesce(date_text, '') = '' THEN 'absent'
                    WHEN parsed IS NOT NULL THEN 'parsed' ELSE 'unparsed' END"""
    return (
        with_date_text.withColumn("parsed", parse_dmy_date(F.col("date_text")))
        .withColumns(
            {
                "date_state": F.expr(state),
                "event_date": F.coalesce("event_date", "parsed"),
            }
        )
        .drop("parsed")
    )
