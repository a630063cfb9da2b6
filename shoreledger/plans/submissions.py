"""Validate requests to the public report form, which may only insert well-formed reports with unused ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreledger.functions import json_objects
from shoreledger.functions.parsing import parse_iso_timestamp
from shoreledger.operators.columns import with_column_once
from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import prune_stored_rows, filter_new_rows
from shoreledger.sources.schemas import COMMUNITY_REPORTS
from shoreledger.sources.workspace import checkpoint_eagerly

REPORT_FIELDS = tuple(name for name in COMMUNITY_REPORTS.columns if name != "report_id")

# Default expressions for fields missing from the payload. An explicit null stays null.
DEFAULTS = {"told_authority": "false", "created_at": "received_at"}

_UUID_PATTERN = r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def validate_submissions(
    submissions: DataFrame, stored_reports: DataFrame
) -> DataFrame:
    """Add `verdict`, `given_id` and the report columns, with defaults applied, to each submission.

    The verdict is the first that applies: 'forbidden' (not a POST), 'malformed' (not a JSON object), 'invalid' (wrong
    type or format), 'duplicate' (id already stored or accepted), 'accepted'. Unexpected but well-formed values, such
    as an unknown report type, are allowed. Stored ids are assumed to be lowercase, like `given_id`.
    """
    checked = checkpoint_eagerly(validated(submissions))
    # Deduplicate retries to the first submission per id before joining against the stored ids.
    first_submissions = aggregate_by(
        checked.dropna(subset="given_id"),
        ["given_id"],
        submission_id="min(submission_id)",
    )
    stored_ids = prune_stored_rows(
        stored_reports.selectExpr("report_id AS given_id"), checked, "given_id"
    )
    accepted = filter_new_rows(first_submissions, stored_ids, ["given_id"])
    return checked.join(
        accepted.selectExpr("submission_id", "true AS is_granted"),
        "submission_id",
        "left",
    ).selectExpr(
        *submissions.columns,
        "coalesce(fault, IF(given_id IS NULL OR is_granted, 'accepted', 'duplicate')) AS verdict",
        "given_id",
        *REPORT_FIELDS,
    )


def validated(submissions: DataFrame) -> DataFrame:
    """Parse each payload and apply row-level validation, setting `fault` on failure and `given_id` otherwise."""
    parsed = with_column_once(
        submissions, "pairs", json_objects.parse_as_map("payload", "string")
    )
    parsed = with_column_once(
        parsed,
        "known",
        json_objects.parse_as_struct("payload", COMMUNITY_REPORTS.columns),
    )
    fields = {
        name: _parse_payload_field(name, data_type)
        for name, data_type in COMMUNITY_REPORTS.columns.items()
    }
    fields["report_id"] = F.lower(
        F.regexp_substr(fields["report_id"], F.lit(_UUID_PATTERN))
    )
    # A field is invalid if a non-null payload value parses to null. An explicit null id is also invalid.
    provided_keys = F.expr(
        "map_keys(map_filter(pairs, (name, value) -> name = 'report_id' OR value IS NOT NULL))"
    )
    invalid_conditions = [
        f"{name} IS NULL AND array_contains(stated, '{name}')" for name in fields
    ]
    checked = parsed.withColumns({**fields, "stated": provided_keys}).selectExpr(
        "*",
        f"""CASE WHEN NOT http_method <=> 'POST' THEN 'forbidden' WHEN pairs IS NULL THEN 'malformed'
                 WHEN {" OR ".join(invalid_conditions)} THEN 'invalid' END AS fault""",
    )
    return checked.selectExpr(
        *submissions.columns,
        "fault",
        "IF(fault IS NULL, report_id, NULL) AS given_id",
        *(
            (
                f"IF(map_contains_key(pairs, '{name}'), {name}, {DEFAULTS[name]}) AS {name}"
                if name in DEFAULTS
                else name
            )
            for name in REPORT_FIELDS
        ),
    )


def _parse_payload_field(name: str, data_type: str) -> Column:
    """Parse a payload field as `data_type`, returning null if it is missing, null or invalid."""
    field_path = f"known.{name}"
    if data_type == "timestamp":
        return parse_iso_timestamp(
            F.expr(json_objects.cast_variant(field_path, "string"))
        )
    return F.expr(json_objects.cast_variant(field_path, data_type))
