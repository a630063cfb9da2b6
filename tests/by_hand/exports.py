import csv
import hashlib
import io
import zipfile

from shoreledger.queries.statements import build_statement
from shoreledger.sources.schemas import EXPORT_FILES, RAW_READINGS, SOURCE_HEADERS
from tests.by_hand.common import group_by
from tests.support.tables import arrow_table, load, run_sql

REQUIRED = set(SOURCE_HEADERS.values())
DIALECTS = {"semicolon_latin1": (";", "latin-1"), "comma_utf8": (",", "utf-8-sig")}
SAMPLE = ("water_body", "matrix", "station", "analyte", "sample_date")


def export_archive_unpack(tables: str) -> list[dict]:
    rows = []
    for file in filter(_is_archive, load(tables, EXPORT_FILES)):
        verdict, n_csv, name, content = _unpack_archive(file)
        size, digest = (
            (None, None)
            if content is None
            else (len(content), hashlib.sha256(content).hexdigest())
        )
        rows.append(
            dict(
                file_id=file["file_id"],
                verdict=verdict,
                n_csv=n_csv,
                member_name=name,
                n_bytes=size,
                digest=digest,
            )
        )
    return rows


def export_dialect_check(tables: str) -> list[dict]:
    return [_check_dialect(file) for file in load(tables, EXPORT_FILES)]


def export_rows_load(tables: str) -> list[dict]:
    lineage, raw_rows = [], []
    for file in load(tables, EXPORT_FILES):
        header, *records = _read_csv_records(file)
        for record_no, fields in enumerate(records, start=1):
            if len(fields) <= len(header):
                padded = fields + [None] * len(header)
                lineage.append(dict(file_id=file["file_id"], record_no=record_no))
                raw_rows.append(
                    {
                        name: padded[header.index(source_name)]
                        for name, source_name in SOURCE_HEADERS.items()
                    }
                )
    cleaned_rows = _run_sql_on_readings(raw_rows, "readings_without_markers", tables)
    return [
        lineage[row.pop("row_no")] | row
        for row in sorted(cleaned_rows, key=lambda row: row["row_no"])
    ]


def export_quarantine(tables: str) -> list[dict]:
    rows = []
    for file in load(tables, EXPORT_FILES):
        verdict, (header, *records) = _check_dialect(file)[
            "verdict"
        ], _read_csv_records(file)
        if verdict != "ok":
            reason = (
                _unpack_archive(file)[0]
                if _is_archive(file) and _content(file) is None
                else verdict
            )
            rows.append(dict(file_id=file["file_id"], record_no=None, reason=reason))
        rows += [
            dict(file_id=file["file_id"], record_no=None, reason="skipped_csv")
            for _ in _skipped_members(file)
        ]
        rows += [
            dict(file_id=file["file_id"], record_no=record_no, reason="too_many_fields")
            for record_no, fields in enumerate(records, start=1)
            if len(fields) > len(header)
        ]
    return rows


def export_resent_files(tables: str) -> list[dict]:
    files = [
        file | {"content": _content(file)}
        for file in load(tables, EXPORT_FILES)
        if _content(file)
    ]
    return [
        dict(
            file_id=file["file_id"],
            first_file_id=first["file_id"],
            n_deliveries=len(duplicates) + 1,
            n_bytes=len(content),
        )
        for (content,), (first, *duplicates) in group_by(files, "content").items()
        for file in duplicates
    ]


def readings_clean_from_exports(tables: str) -> list[dict]:
    return _run_sql_on_readings(
        export_rows_load(tables), "readings_clean_national", tables
    )


def cleaning_run_notices(tables: str) -> list[dict]:
    records = export_rows_load(tables)
    notices = {
        ("skipped_csv", file["file_id"], name, None)
        for file in load(tables, EXPORT_FILES)
        for name in _skipped_members(file)
    }
    for (station,), group in group_by(records, "station").items():
        if station is not None and all(
            record["place_name"] is None for record in group
        ):
            notices.add(("nameless_station", None, station, len(group)))
    for (water_body,), group in group_by(records, "water_body").items():
        if (
            "saltrava" in (water_body or "").lower()
            or "mirqu" in (water_body or "").lower()
        ):
            notices.add(("watched_site", None, water_body, len(group)))
    if not any(
        "saltrava" in (record["water_body"] or "").lower() for record in records
    ):
        notices.add(("watched_site_absent", None, "saltrava", 0))
    return [
        dict(zip(("notice", "file_id", "subject", "n_records"), notice))
        for notice in notices
    ]


def readings_incremental_refresh(tables: str) -> list[dict]:
    existing = group_by(
        run_sql(build_statement("readings_clean_national"), tables), *SAMPLE
    )
    rows = []
    for key, (row,) in group_by(clean_with_deliveries(tables), *SAMPLE).items():
        if key not in existing:
            rows.append(row | {"outcome": "new"})
        elif row["n_source_rows"] > existing[key][0]["n_source_rows"]:
            rows.append(row | {"outcome": "more_results"})
        elif any(
            row[name] != existing[key][0][name]
            for name in ("place_name", "name_flag", "lat", "lon")
        ):
            rows.append(row | {"outcome": "station_changed"})
    return rows


def clean_with_deliveries(tables: str) -> list[dict]:
    return _run_sql_on_readings(
        load(tables, RAW_READINGS) + export_rows_load(tables),
        "readings_clean_national",
        tables,
    )


def _run_sql_on_readings(readings: list[dict], name: str, tables: str) -> list[dict]:
    raw_table = arrow_table(
        RAW_READINGS,
        [reading | {"row_no": row_no} for row_no, reading in enumerate(readings)],
    )
    return run_sql(build_statement(name), tables, raw_readings=raw_table)


def _is_archive(file: dict) -> bool:
    return file["file_name"].lower().endswith(".zip")


def _unpack_archive(file: dict) -> tuple:
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["file_bytes"] or b""))
        members = [name for name in archive.namelist() if name[-4:].lower() == ".csv"]
        if not members:
            return "no_csv", 0, None, None
        return (
            "several_csv" if members[1:] else "ok",
            len(members),
            members[0],
            archive.read(members[0]),
        )
    except zipfile.BadZipFile:
        return "unreadable", None, None, None


def _skipped_members(file: dict) -> list[str]:
    if not _is_archive(file) or _unpack_archive(file)[0] != "several_csv":
        return []
    return [
        name
        for name in zipfile.ZipFile(io.BytesIO(file["file_bytes"])).namelist()
        if name[-4:].lower() == ".csv"
    ][1:]


def _content(file: dict) -> bytes | None:
    return _unpack_archive(file)[3] if _is_archive(file) else file["file_bytes"]


def _check_dialect(file: dict) -> dict:
    result = dict(
        file_id=file["file_id"],
        verdict="no_data",
        dialect=None,
        n_columns=None,
        missing_headers=None,
    )
    if not _content(file):
        return result
    header_line = _content(file).split(b"\n")[0].removesuffix(b"\r")
    headers = {}
    for dialect, (delimiter, encoding) in DIALECTS.items():
        try:
            headers[dialect] = next(
                csv.reader([header_line.decode(encoding)], delimiter=delimiter)
            )
        except UnicodeDecodeError:
            continue
    dialect = max(headers, key=lambda name: len(REQUIRED.intersection(headers[name])))
    missing = sorted(REQUIRED.difference(headers[dialect]))
    verdict = "missing_columns" if missing else "ok"
    return result | dict(
        verdict=verdict,
        dialect=dialect,
        n_columns=len(headers[dialect]),
        missing_headers=missing,
    )


def _read_csv_records(file: dict) -> list[list[str]]:
    dialect_check = _check_dialect(file)
    if dialect_check["verdict"] != "ok":
        return [[]]
    delimiter, encoding = DIALECTS[dialect_check["dialect"]]
    buffer = io.StringIO(_content(file).decode(encoding, "replace"), newline="")
    return [fields for fields in csv.reader(buffer, delimiter=delimiter) if fields]
