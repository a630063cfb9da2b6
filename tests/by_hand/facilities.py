import json
from collections import Counter
from datetime import datetime
from functools import cache
from itertools import pairwise
from operator import itemgetter

from shoreledger.sources.schemas import (
    FACILITIES,
    FACILITY_EVENTS,
    FACILITY_PAGES,
    LISTING_PAGES,
)
from tests.by_hand import dom
from tests.by_hand.common import connected_components, group_by, select_columns
from tests.support.tables import load, utc

SECTION_IDS = (
    "titular",
    "instrumentos-aplicables",
    "procedimientos-sancionatorios",
    "sanciones",
    "fiscalizaciones",
    "medidas-provisionales",
    "requerimiento-ingreso",
    "seguimientos",
)
CASE_SECTION_IDS = (
    "procedimientos-sancionatorios",
    "fiscalizaciones",
    "medidas-provisionales",
)
EVENT_COLUMNS = (
    "facility_id",
    "section_label",
    "row_pos",
    "case_ref",
    "case_status",
    "scraped_at",
)

fetch_order_key = itemgetter("fetched_at", "page_id")
listing_order_key = itemgetter("fetched_at", "page_id", "row_pos")


def listing_rows(tables: str) -> list[dict]:
    rows = []
    for page in load(tables, LISTING_PAGES):
        results_table = dom.parse(page["html"]).first("table", id="tResultado")
        complete_rows = (
            [cells for cells in results_table.body_rows() if len(cells) >= 7]
            if results_table
            else []
        )
        for position, cells in enumerate(complete_rows, start=1):
            columns = (
                "facility_name",
                "owner_name",
                "region_name",
                "category",
                "commune",
            )
            fields = {
                column: cell.visible_text() for column, cell in zip(columns, cells[1:])
            }
            url = (cells[6].first("a") or dom.Element("a")).attributes.get("href")
            if url is not None and url[:4] != "http":
                url = "https://registro.example" + url
            fetch_metadata = select_columns(page, "page_id", "crawl_id", "fetched_at")
            rows.append(
                fetch_metadata | fields | dict(row_pos=position, detail_url=url)
            )
    return rows


def listing_crawl_completeness(tables: str) -> list[dict]:
    rows = []
    for (crawl_id,), fetches in group_by(
        load(tables, LISTING_PAGES), "crawl_id"
    ).items():
        valid_fetches = [
            f
            for f in fetches
            if f["page_no"] >= 1
            and dom.parse(f["html"]).first("table", id="tResultado")
        ]
        page_numbers = {fetch["page_no"] for fetch in valid_fetches}
        reached_end = False
        if valid_fetches:
            last_page = dom.parse(
                max(valid_fetches, key=itemgetter("page_no", "fetched_at", "page_id"))[
                    "html"
                ]
            )
            link_classes = [
                link.attributes.get("class", "") for link in last_page.below("a")
            ]
            next_classes = [
                classes
                for classes in link_classes
                if {"paginate_button", "next"} <= set(classes.split())
            ]
            reached_end = not next_classes or "disabled" in next_classes[0]
        n_missing = max(page_numbers, default=0) - len(page_numbers)
        rows.append(
            dict(
                crawl_id=crawl_id,
                n_fetches=len(fetches),
                n_pages=len(page_numbers),
                last_page=max(page_numbers, default=0),
                n_missing=n_missing,
                reached_end=reached_end,
                is_complete=reached_end and n_missing == 0,
            )
        )
    return rows


def target_facilities(tables: str) -> list[dict]:
    matched_rows = []
    for row in listing_rows(tables):
        search_text = f"{row['facility_name']} {row['owner_name']}".lower()
        targets = [
            target
            for target in ("cupralva", "olenar", "termo zunda")
            if target in search_text
        ]
        is_local = row["region_name"] == "Región de Valmería" and row["commune"] in (
            "Mirquén",
            "Brumalde",
        )
        if targets and is_local and row["detail_url"]:
            matched_rows.append(row | {"targets": targets})
    columns = ("detail_url", "facility_name", "owner_name", "commune", "targets")
    return [
        select_columns(max(rows, key=listing_order_key), *columns)
        | {"n_listed": len(rows)}
        for rows in group_by(matched_rows, "detail_url").values()
    ]


def target_fetch_status(tables: str) -> list[dict]:
    rows = []
    fetches = group_by(load(tables, FACILITY_PAGES), "url")
    latest_pages = _latest_pages_by_url(tables)
    for target in target_facilities(tables):
        n_fetches, page = len(fetches[target["detail_url"],]), latest_pages.get(
            target["detail_url"]
        )
        fetch_info = dict(
            status="no_html" if n_fetches else "never_fetched",
            fetched_at=None,
            page_id=None,
            n_sections=None,
        )
        if page:
            sections = [
                name
                for name in SECTION_IDS
                if page["notes"].get(name) != "section not found on this page"
            ]
            fetch_info = dict(
                status="ok" if sections else "error_page", n_sections=len(sections)
            )
            fetch_info |= select_columns(page, "fetched_at", "page_id")
        rows.append(
            select_columns(target, "detail_url", "facility_name")
            | fetch_info
            | {"n_fetches": n_fetches}
        )
    return rows


def facility_section_status(tables: str) -> list[dict]:
    return [
        select_columns(page, "page_id", "facility_name")
        | dict(section_id=name, n_rows=len(page[name]), note=page["notes"].get(name))
        for page in _parse_detail_pages(tables)
        for name in SECTION_IDS
    ]


def facility_section_rows(tables: str) -> list[dict]:
    return [
        dict(page_id=page["page_id"], section_id=name, row_pos=position, cells=cells)
        for page in _parse_detail_pages(tables)
        for name in SECTION_IDS
        for position, cells in enumerate(page[name], start=1)
    ]


def facility_event_rows(tables: str) -> list[dict]:
    return [
        event for page in _parse_detail_pages(tables) for event in _extract_events(page)
    ]


def facility_plain_language(tables: str) -> list[dict]:
    return [
        select_columns(page, "page_id", "url")
        | {"summary_lines": list(_summary_sentences(page))}
        for page in _parse_detail_pages(tables)
    ]


def monitoring_subcomponents(tables: str) -> list[dict]:
    mentions = [
        dict(
            subcomponent=name,
            url=page["url"],
            is_alone=len(_parse_subcomponents(cells)) == 1,
        )
        for page in _latest_pages_by_url(tables).values()
        for cells in page["seguimientos"]
        for name in _parse_subcomponents(cells)
    ]
    return [
        dict(
            subcomponent=name,
            n_reports=len(rows),
            n_facilities=len(group_by(rows, "url")),
            n_alone=sum(row["is_alone"] for row in rows),
        )
        for (name,), rows in group_by(mentions, "subcomponent").items()
    ]


def monitoring_report_lapses(tables: str) -> list[dict]:
    periods_per_year = {"Mensual": 12, "Trimestral": 4, "Semestral": 2, "Anual": 1}
    reports = [
        dict(
            url=url,
            permit=cells.get("RCA Asociada", ""),
            frequency=cells["Frecuencia"],
            text=cells.get("Fecha Informe"),
        )
        for url, page in _latest_pages_by_url(tables).items()
        for cells in page["seguimientos"]
        if cells.get("Frecuencia") in periods_per_year
    ]
    rows = []
    for (url, permit, frequency), group in group_by(
        reports, "url", "permit", "frequency"
    ).items():
        dates = [date for report in group if (date := _day(report["text"]))]
        *filed_periods, current_period = (
            (12 * date.year + date.month - 1) * periods_per_year[frequency] // 12
            for date in [*dates, _latest_pages_by_url(tables)[url]["fetched_at"]]
        )
        filing_flags = "".join(
            "+" if period in filed_periods else "-"
            for period in range(
                min(filed_periods, default=current_period), current_period
            )
        )
        lapses = dict(
            n_due=len(filing_flags),
            n_missed=filing_flags.count("-"),
            longest_lapse=max(map(len, filing_flags.split("+"))),
        )
        rows.append(
            dict(
                url=url,
                permit=permit,
                frequency=frequency,
                n_reports=len(group),
                n_undated=len(group) - len(dates),
                last_report=max(dates, default=None),
                **lapses if dates else dict.fromkeys(lapses),
            )
        )
    return rows


def section_header_drift(tables: str) -> list[dict]:
    observed_layouts = [
        page | dict(section_id=name, layout="|".join(headers))
        for page in _parse_detail_pages(tables)
        for name, headers in page["headers"].items()
    ]
    rows = []
    for section_pages in group_by(observed_layouts, "section_id").values():
        ranked = sorted(
            group_by(section_pages, "layout").values(),
            key=lambda pages: (-len(pages), pages[0]["layout"]),
        )
        for pages in ranked:
            fetch_times = [page["fetched_at"] for page in pages]
            stats = dict(n_pages=len(pages), n_urls=len(group_by(pages, "url")))
            stats |= dict(first_seen=min(fetch_times), last_seen=max(fetch_times))
            rows.append(
                select_columns(pages[0], "section_id", "layout")
                | stats
                | {"is_usual": pages is ranked[0]}
            )
    return rows


def facility_page_changes(tables: str) -> list[dict]:
    rows = []
    for fetches in group_by(
        (
            page
            for page in _parse_detail_pages(tables)
            if any(map(page.get, SECTION_IDS))
        ),
        "url",
    ).values():
        for previous, current in pairwise(sorted(fetches, key=fetch_order_key)):
            for name in SECTION_IDS:
                old, new = (
                    Counter(frozenset(cells.items()) for cells in page[name])
                    for page in (previous, current)
                )
                counts = dict(
                    n_added=(new - old).total(),
                    n_removed=(old - new).total(),
                    n_same=(old & new).total(),
                )
                if old != new:
                    change_metadata = dict(
                        section_id=name, prior_page_id=previous["page_id"]
                    )
                    rows.append(
                        select_columns(current, "page_id", "url")
                        | change_metadata
                        | counts
                    )
    return rows


def facility_holder_groups(tables: str) -> list[dict]:
    holders = {
        url: {cells.get("Código") for cells in page["titular"]} - {None, ""}
        for url, page in _latest_pages_by_url(tables).items()
    }
    return [
        dict(
            url=url,
            group_url=min(group),
            n_facilities=len(group),
            n_holders=len(set().union(*map(holders.get, group))),
        )
        for group in connected_components(
            list(holders), lambda left, right: bool(holders[left] & holders[right])
        )
        for url in group
    ]


def facility_snapshot(tables: str) -> list[dict]:
    return [
        dict(
            detail_url=page["url"],
            facility_name=page["facility_name"],
            retrieved_at=page["fetched_at"],
            section_rows=[len(page[name]) for name in SECTION_IDS],
            summary_lines=list(_summary_sentences(page)),
            section_notes=[page["notes"].get(name) for name in SECTION_IDS],
        )
        for _, page in _target_pages(tables)
    ]


def facility_snapshot_replay(tables: str) -> list[dict]:
    return [
        select_columns(event, *EVENT_COLUMNS)
        | {"new_facility": page["url"] not in _stored(tables)}
        for _, page in _target_pages(tables)
        for event in _extract_events(page)
    ]


def facilities_weekly_sync(tables: str) -> list[dict]:
    appended_counts = Counter(
        page["url"] for _, page in _target_pages(tables) for _ in _extract_events(page)
    )
    total_counts = appended_counts + _event_counts(tables)
    return [
        row
        | dict(
            n_appended=appended_counts[row["facility_id"]],
            n_events=total_counts[row["facility_id"]],
        )
        for row in _upsert_facilities(
            tables,
            [
                target | select_columns(page, "fetched_at")
                for target, page in _target_pages(tables)
            ],
        )
    ]


def facility_upsert_national(tables: str) -> list[dict]:
    listings_by_url = group_by(
        (row for row in listing_rows(tables) if row["detail_url"]), "detail_url"
    )
    merged = _upsert_facilities(
        tables, [max(rows, key=listing_order_key) for rows in listings_by_url.values()]
    )
    return [
        row | {"n_listed": len(listings_by_url[row["facility_id"],])} for row in merged
    ]


def events_append_new(tables: str) -> list[dict]:
    seen = [
        (row["facility_id"], row["section_label"], _try_parse_json(row["raw_json"]))
        for row in load(tables, FACILITY_EVENTS)
    ]
    rows = []
    for event in sorted(
        facility_event_rows(tables), key=itemgetter("scraped_at", "page_id", "row_pos")
    ):
        dedup_key = (event["facility_id"], event["section_label"], event["cells"])
        if event["facility_id"] in _stored(tables) and dedup_key not in seen:
            seen.append(dedup_key)
            rows.append(select_columns(event, "page_id", *EVENT_COLUMNS))
    return rows


def event_orphan_check(tables: str) -> list[dict]:
    return [
        dict(
            origin=origin,
            facility_id=facility_id,
            n_events=len(rows),
            n_cases=len({row["case_ref"] for row in rows} - {None, ""}),
            last_seen=max(
                (row["scraped_at"] for row in rows if row["scraped_at"]), default=None
            ),
        )
        for origin, events in [
            ("stored", load(tables, FACILITY_EVENTS)),
            ("incoming", facility_event_rows(tables)),
        ]
        for (facility_id,), rows in group_by(events, "facility_id").items()
        if facility_id not in _stored(tables)
    ]


def facility_cascade_delete(tables: str) -> list[dict]:
    counts = _event_counts(tables)
    cutoff = utc(2026, 1, 1)
    deleted_urls = {
        url
        for url, row in _stored(tables).items()
        if (row["last_scraped_at"] or cutoff) < cutoff
    }
    return [
        dict(
            facility_id=url,
            is_deleted=url in deleted_urls,
            n_events_before=counts[url],
            n_events_after=counts[url] * (url not in deleted_urls),
        )
        for url in _stored(tables)
    ]


def stream_facility_events(tables: str) -> list[dict]:
    key_columns = ("facility_id", "section_label", "case_ref", "case_status")
    valid_events = (
        event
        for event in facility_event_rows(tables)
        if event["case_ref"] and event["case_status"]
    )
    return [
        select_columns(first, *key_columns, "page_id", "scraped_at")
        | {
            "owner_name": _stored(tables)
            .get(first["facility_id"], {})
            .get("owner_name")
        }
        for first, *_ in group_by(valid_events, *key_columns).values()
    ]


@cache
def _parse_detail_pages(tables: str) -> list[dict]:
    """Load the detail pages and add each page's parsed heading, rows (keyed by section ID), notes and headers."""
    pages = load(tables, FACILITY_PAGES)
    for page in pages:
        tree = dom.parse(page["html"])
        heading = tree.first("h1", "h2", "h3")
        page.update(
            facility_name=heading and heading.visible_text(), notes={}, headers={}
        )
        for name in SECTION_IDS:
            section = tree.first("div", id=name)
            if html_table := section and section.first("table"):
                headers = page["headers"][name] = [
                    cell.listed_text() for cell in html_table.below("th")
                ]
                page[name] = [
                    dict(zip(headers, map(dom.Element.listed_text, cells)))
                    for cells in html_table.body_rows()
                ]
            else:
                page[name] = []
                page["notes"][name] = (
                    section.visible_text()
                    if section
                    else "section not found on this page"
                )
    return pages


@cache
def _stored(tables: str) -> dict[str, dict]:
    return {row["facility_id"]: row for row in load(tables, FACILITIES)}


def _event_counts(tables: str) -> Counter:
    return Counter(row["facility_id"] for row in load(tables, FACILITY_EVENTS))


def _latest_pages_by_url(tables: str) -> dict[str, dict]:
    return {
        page["url"]: page
        for page in sorted(_parse_detail_pages(tables), key=fetch_order_key)
        if page["html"] is not None
    }


def _target_pages(tables: str) -> list[tuple[dict, dict]]:
    latest_pages = _latest_pages_by_url(tables)
    return [
        (row, latest_pages[row["detail_url"]])
        for row in target_facilities(tables)
        if row["detail_url"] in latest_pages
    ]


def _extract_events(page: dict) -> list[dict]:
    return [
        dict(
            page_id=page["page_id"],
            section_label=name.replace("-", " ").title(),
            row_pos=position,
            facility_id=page["url"],
            case_ref=cells.get("Rol" if cells.get("Rol") else "Expediente"),
            event_date=None,
            case_status=cells.get("Estado"),
            cells=cells,
            scraped_at=page["fetched_at"],
        )
        for name in CASE_SECTION_IDS
        for position, cells in enumerate(page[name], start=1)
    ]


def _day(text: str | None):
    try:
        return datetime.strptime(text or "", "%d-%m-%Y").date()
    except ValueError:
        return None


def _parse_subcomponents(cells: dict) -> set[str]:
    return set(map(str.strip, cells.get("SubComponente Ambiental", "").split(";"))) - {
        ""
    }


def _summary_sentences(page: dict):
    defaults = dict.fromkeys(["Rol", "Fecha Inicio", "Estado"], "?")
    for cells in page["procedimientos-sancionatorios"]:
        yield "Sanction procedure {Rol} (started {Fecha Inicio}): {Estado}".format_map(
            defaults | cells
        )
    if note := page["notes"].get("procedimientos-sancionatorios"):
        yield note
    if reports := page["seguimientos"]:
        subcomponents = sorted(set().union(*map(_parse_subcomponents, reports)))
        yield f"{len(reports)} monitoring reports on file, covering: " + ", ".join(
            subcomponents
        )
    if permits := page["instrumentos-aplicables"]:
        titles = list(filter(None, (cells.get("Nombre") for cells in permits)))
        preview = "; ".join(titles[:3]) + "..." * bool(titles[3:])
        yield f"{len(permits)} applicable permits/RCAs on file, including: {preview}"


def _upsert_facilities(tables: str, listings: list[dict]) -> list[dict]:
    merged = {url: row | {"outcome": "kept"} for url, row in _stored(tables).items()}
    for row in listings:
        url = row["detail_url"]
        changes = dict(
            last_scraped_at=row["fetched_at"],
            outcome="updated" if url in merged else "inserted",
        )
        base = merged.get(url, dict(facility_id=url, lat=None, lon=None))
        merged[url] = (
            base | select_columns(row, "owner_name", "commune", "detail_url") | changes
        )
    return list(merged.values())


def _try_parse_json(text: str | None):
    try:
        return json.loads(text or "")
    except ValueError:
        return None
