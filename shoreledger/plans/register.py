"""Analyses across the register's detail pages: coverage, changes over time and links between facilities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreledger.functions.parsing import parse_dmy_date
from shoreledger.functions.sql import literals
from shoreledger.functions.times import utc_date
from shoreledger.operators.components import with_component
from shoreledger.operators.groups import aggregate_by, with_group_aggregates
from shoreledger.operators.joins import skew_join
from shoreledger.operators.ordering import with_preceding_values
from shoreledger.plans.pages import (
    ALL_SECTIONS,
    REPORT_COMPONENTS,
    HOLDERS,
    MONITORING,
    SECTION_COUNT,
    build_documents,
    get_latest_pages,
    parse_section_rows,
    parse_sections,
)
from shoreledger.sources.workspace import checkpoint_eagerly, staged

# Maps the register's reporting frequency labels to the period length in months.
REPORTING_MONTHS = {"Mensual": 1, "Trimestral": 3, "Semestral": 6, "Anual": 12}


def get_fetch_status(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each target facility with the `status` of the page that a sync would use.

    A sync skips 'never_fetched' and 'no_html' targets, and finds no events on an 'error_page' (a page with no
    sections). The sync still succeeds, so this is the only place where those omissions are visible.
    """
    target_pages = skew_join(
        pages, targets.selectExpr("detail_url AS url"), ["url"], "left_semi"
    )
    fetches = aggregate_by(
        target_pages.selectExpr(
            "*", "url AS detail_url", f"{SECTION_COUNT} AS n_sections"
        ),
        ["detail_url"],
        n_fetches="count(*)",
        used="max(struct(fetched_at, page_id, n_sections)) FILTER (WHERE html IS NOT NULL)",
    )
    return targets.join(fetches, "detail_url", "left").selectExpr(
        "detail_url",
        "facility_name",
        """CASE WHEN n_fetches IS NULL THEN 'never_fetched' WHEN used IS NULL THEN 'no_html'
                WHEN used.n_sections = 0 THEN 'error_page' ELSE 'ok' END AS status""",
        "coalesce(n_fetches, 0) AS n_fetches",
        "used.*",
    )


def summarize_monitored_components(pages: DataFrame) -> DataFrame:
    """Count reports and facilities per environmental component, using each facility's latest page."""
    reports = parse_section_rows(get_latest_pages(pages), [MONITORING]).selectExpr(
        "url", f"{REPORT_COMPONENTS} AS named"
    )
    return aggregate_by(
        reports.selectExpr(
            "url", "size(named) = 1 AS is_alone", "explode(named) AS subcomponent"
        ),
        ["subcomponent"],
        n_reports="count(*)",
        n_facilities="count(DISTINCT url)",
        n_alone="count_if(is_alone)",
    )


def find_reporting_gaps(pages: DataFrame) -> DataFrame:
    """Count calendar periods with no monitoring report per facility, permit and frequency on the latest pages.

    Reports are due from the period of the first dated report through the last period completed before the page was
    fetched. Without a dated report the due periods are unknown, so the gap metrics are null.
    """
    reports = parse_section_rows(get_latest_pages(pages), [MONITORING]).selectExpr(
        "*",
        "nvl(cells['RCA Asociada'], '') AS permit",
        "cells['Frecuencia'] AS frequency",
    )
    months = F.create_map(
        *(F.lit(item) for pair in REPORTING_MONTHS.items() for item in pair)
    )[F.col("frequency")]

    def to_period(date_col: Column) -> Column:
        return F.floor((F.year(date_col) * 12 + F.month(date_col) - 1) / months).cast(
            "int"
        )

    periodic = reports.filter(months.isNotNull()).withColumn(
        "day", parse_dmy_date(F.col("cells")["Fecha Informe"])
    )
    obligations = aggregate_by(
        periodic.withColumns(
            {
                "period": to_period(F.col("day")),
                "open_period": to_period(utc_date("fetched_at")),
            }
        ),
        ["url", "permit", "frequency", "open_period"],
        n_reports="count(*)",
        n_undated="count_if(day IS NULL)",
        last_report="max(day)",
        filed="sort_array(collect_set(period) FILTER (WHERE period < open_period))",
    )
    gaps_sql = "transform(filed, (period, at) -> nvl(get(filed, at + 1), open_period) - period - 1)"
    return obligations.selectExpr(
        "*", f"IF(last_report IS NULL, NULL, {gaps_sql}) AS lapses"
    ).selectExpr(
        "url",
        "permit",
        "frequency",
        "n_reports",
        "n_undated",
        "last_report",
        "aggregate(lapses, 0, (total, lapse) -> total + lapse + 1) AS n_due",
        "aggregate(lapses, 0, (total, lapse) -> total + lapse) AS n_missed",
        "array_max(array_append(lapses, 0)) AS longest_lapse",
    )


def summarize_header_layouts(pages: DataFrame) -> DataFrame:
    """List each section's table header layouts and when they were seen. A new layout indicates schema drift."""
    layouts = aggregate_by(
        parse_sections(pages)
        .filter("has_table")
        .selectExpr("*", "array_join(headers, '|') AS layout"),
        ["section_id", "layout"],
        n_pages="count(*)",
        n_urls="count(DISTINCT url)",
        first_seen="min(fetched_at)",
        last_seen="max(fetched_at)",
    )
    with_most_common = with_group_aggregates(
        layouts, ["section_id"], usual="min(struct(-n_pages, layout)).layout"
    )
    return with_most_common.selectExpr(*layouts.columns, "layout = usual AS is_usual")


def detect_page_changes(pages: DataFrame) -> DataFrame:
    """Find sections with rows added or removed since the previous fetch. An edited row counts as one of each.

    Pages with no rows, such as error pages, are skipped. Each page is shuffled as sorted SHA-256 digests of its rows,
    and only sections whose digests differ are compared row by row.
    """
    digest_sql = "unhex(sha2(to_json(sort_array(map_entries(cells))), 256))"
    page_digests = (
        build_documents(pages)
        .filter("exists(map_values(sections), content -> size(content.rows) > 0)")
        .selectExpr(
            "url",
            "fetched_at",
            "page_id",
            f"transform(map_values(sections), part -> sort_array(transform(part.rows, cells -> {digest_sql}))) AS digests",
        )
    )
    with_previous = with_preceding_values(
        checkpoint_eagerly(page_digests),
        ["url"],
        ["fetched_at", "page_id"],
        F.struct("page_id", "digests"),
        "before",
    )
    by_section = (
        with_previous.filter("size(before) > 0")
        .selectExpr("*", "posexplode(digests) AS (at, now)")
        .selectExpr(
            "page_id",
            f"array({literals(ALL_SECTIONS)})[at] AS section_id",
            "url",
            "before[0].page_id AS prior_page_id",
            "now",
            "before[0].digests[at] AS earlier",
        )
    )
    keys = ["page_id", "section_id", "url", "prior_page_id"]
    row_digests = (
        by_section.filter("now <> earlier")
        .selectExpr(*keys, "stack(2, true, now, false, earlier) AS (is_now, digests)")
        .selectExpr(*keys, "is_now", "explode(digests) AS digest")
    )
    return aggregate_by(
        aggregate_by(
            row_digests,
            [*keys, "digest"],
            n_now="count_if(is_now)",
            n_earlier="count_if(NOT is_now)",
        ),
        keys,
        n_added="sum(greatest(n_now - n_earlier, 0))",
        n_removed="sum(greatest(n_earlier - n_now, 0))",
        n_same="sum(least(n_now, n_earlier))",
    )


def group_facilities_by_holder(pages: DataFrame) -> DataFrame:
    """Group facilities into connected components by shared permit holder codes, regardless of owner names."""
    holder_codes_sql = "array_distinct(filter(transform(rows, cells -> cells['Código']), code -> code <> ''))"
    # Model each holder as its own node, so a holder with n facilities needs n edges rather than n squared.
    edges = staged(
        parse_sections(get_latest_pages(pages), [HOLDERS])
        .selectExpr("url", f"explode_outer({holder_codes_sql}) AS holder")
        .selectExpr(
            "*", "concat('facility ', url) AS one", "concat('holder ', holder) AS other"
        )
    )
    members = checkpoint_eagerly(
        with_component(edges, "one", edges.dropna()).select(
            "component", "url", "holder"
        )
    )
    component_stats = aggregate_by(
        members,
        ["component"],
        group_url="min(url)",
        n_facilities="count(DISTINCT url)",
        n_holders="count(DISTINCT holder)",
    )
    return skew_join(
        members.select("component", "url").distinct(), component_stats, ["component"]
    ).drop("component")
