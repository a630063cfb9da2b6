import json
import re
from datetime import datetime, timedelta

from shoreledger.sources.schemas import COMMUNITY_REPORTS, REPORT_SUBMISSIONS
from tests.by_hand.common import distance_km, connected_components, select_columns
from tests.support.tables import load

JSON_TYPES = dict(
    happened_at=[str],
    report_type=[str],
    notes=[str],
    reporter_name=[str],
    lat=[int, float],
    lon=[int, float],
    told_authority=[bool],
    created_at=[str],
)


def report_submission_check(tables: str) -> list[dict]:
    return [
        select_columns(row, "submission_id", "verdict", "given_id")
        for row in _validate_submissions(tables)
    ]


def report_intake(tables: str) -> list[dict]:
    accepted = [
        row for row in _validate_submissions(tables) if row["verdict"] == "accepted"
    ]
    return [
        select_columns(row, "submission_id", "given_id", *JSON_TYPES)
        for row in accepted
    ]


def stream_report_intake(tables: str) -> list[dict]:
    return report_intake(tables)


def report_incident_clusters(tables: str) -> list[dict]:
    valid_reports = [
        report
        for report in load(tables, COMMUNITY_REPORTS)
        if report["happened_at"]
        and -56 <= (report["lat"] or 0) <= -17
        and -76 <= (report["lon"] or 0) <= -66
    ]
    rows = []
    for incident in connected_components(valid_reports, are_near):
        ids, event_times = (
            [report[name] for report in incident]
            for name in ("report_id", "happened_at")
        )
        stats = dict(
            incident_id=min(ids),
            n_reports=len(ids),
            began_at=min(event_times),
            ended_at=max(event_times),
        )
        rows += [stats | {"report_id": report_id} for report_id in ids]
    return rows


def are_near(one: dict, other: dict) -> bool:
    return (
        abs(one["happened_at"] - other["happened_at"]) <= timedelta(hours=3)
        and distance_km(one, other) <= 1
    )


def _validate_submissions(tables: str) -> list[dict]:
    seen_ids = {report["report_id"] for report in load(tables, COMMUNITY_REPORTS)}
    rows = []
    for submission in load(tables, REPORT_SUBMISSIONS):
        row = dict(
            submission_id=submission["submission_id"], given_id=None
        ) | _parse_submission(submission)
        if row["given_id"] in seen_ids:
            row["verdict"] = "duplicate"
        elif row["given_id"]:
            seen_ids.add(row["given_id"])
        rows.append(row)
    return rows


def _parse_submission(submission: dict) -> dict:
    if submission["http_method"] != "POST":
        return {"verdict": "forbidden"}
    try:
        payload = json.loads(submission["payload"] or "", parse_constant=int)
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return {"verdict": "malformed"}
    report = dict.fromkeys(JSON_TYPES) | dict(
        told_authority=False, created_at=submission["received_at"]
    )
    try:
        report |= {
            name: _parse_field(name, payload[name])
            for name in JSON_TYPES
            if name in payload
        }
    except ValueError:
        return {"verdict": "invalid"}
    if "report_id" in payload:
        report["given_id"] = str(payload["report_id"]).lower()
        if (
            re.sub("[0-9a-f]", "x", report["given_id"])
            != "xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx"
        ):
            return {"verdict": "invalid"}
    return report | {"verdict": "accepted"}


def _parse_field(name: str, value):
    if value is None:
        return None
    if type(value) not in JSON_TYPES[name]:
        raise ValueError(name)
    if name.endswith("_at"):
        timestamp_format = (
            "%Y-%m-%dT%H:%M:%S.%f%z" if "." in value else "%Y-%m-%dT%H:%M:%S%z"
        )
        return datetime.strptime(value, timestamp_format)
    return float(value) if name in ("lat", "lon") else value
