"""Parse saved result pages of the facility register, select target facilities, and check crawl completeness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreledger.functions import markup
from shoreledger.functions.sql import literal
from shoreledger.operators.columns import with_column_once
from shoreledger.operators.groups import aggregate_by
from shoreledger.settings import REGISTER_URL, FacilityScope

RESULT_TABLE_ID = "tResultado"

# The cells that follow the row number in a result row. The cell after them links to the detail page.
TEXT_CELLS = ("facility_name", "owner_name", "region_name", "category", "commune")
_LINK_CELL_INDEX = 1 + len(TEXT_CELLS)

_PAGE = markup.normalize_html("html")
_RESULT_TABLE = markup.elements_by_id(_PAGE, "table", [RESULT_TABLE_ID]) + "[0]"


def listing_rows(pages: DataFrame, register_url: str = REGISTER_URL) -> DataFrame:
    """Return one row per facility on each result page, with an absolute `detail_url`.

    Table rows with too few cells are notes and are skipped.
    """
    full_rows = f"filter({markup.body_rows(_RESULT_TABLE)}, cells -> size(cells) > {_LINK_CELL_INDEX})"
    rows = pages.selectExpr(
        "page_id",
        "crawl_id",
        "fetched_at",
        f"posexplode({full_rows}) AS (place, cells)",
    )
    cell_texts = f"transform(slice(cells, 2, {len(TEXT_CELLS)}), cell -> {markup.visible_text('cell')})"
    first_link = f"get({markup.opening_tags(f'cells[{_LINK_CELL_INDEX}]', 'a')}, 0)"
    href = markup.decoded(markup.get_attribute(first_link, "href"))
    return with_column_once(
        rows, "parsed", f"struct({cell_texts} AS texts, {href} AS href)"
    ).selectExpr(
        "page_id",
        "place + 1 AS row_pos",
        "crawl_id",
        "fetched_at",
        *(f"parsed.texts[{index}] AS {name}" for index, name in enumerate(TEXT_CELLS)),
        f"concat(IF(startswith(parsed.href, 'http'), '', {literal(register_url)}), parsed.href) AS detail_url",
    )


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest listing row for each non-null `detail_url`, with its listing count in `n_listed`."""
    order_cols = ["fetched_at", "page_id", "row_pos"]
    value_cols = [
        name for name in listings.columns if name not in ("detail_url", *order_cols)
    ]
    return aggregate_by(
        listings.filter("detail_url IS NOT NULL"),
        ["detail_url"],
        latest=f"max(struct({', '.join(order_cols + value_cols)}))",
        n_listed="count(*)",
    ).select("detail_url", "latest.*", "n_listed")


def select_target_facilities(
    listings: DataFrame, scope: FacilityScope = FacilityScope()
) -> DataFrame:
    """Return one row per in-scope facility, with the `targets` matched in its facility or owner name."""
    search_terms = F.lit(sorted({target.lower() for target in scope.targets})).cast(
        "array<string>"
    )
    names = F.lower(F.concat_ws(" ", "facility_name", "owner_name"))
    in_area = listings.filter(
        (F.col("region_name") == scope.region)
        & F.col("commune").isin(list(scope.communes))
    )
    matched = in_area.withColumn(
        "targets", F.filter(search_terms, lambda target: names.contains(target))
    )
    return get_latest_listings(matched.filter("size(targets) > 0")).select(
        "detail_url", "facility_name", "owner_name", "commune", "targets", "n_listed"
    )


def check_crawl_completeness(pages: DataFrame) -> DataFrame:
    """Check whether each crawl fetched every listing page, up to one with no enabled next button.

    An interrupted crawl looks like a shorter listing, so missing facilities cannot be detected from the rows alone.
    """
    link_classes = f"transform({markup.opening_tags(_PAGE, 'a')}, link -> {markup.get_attribute('link', 'class')})"
    is_next_button = r"size(array_intersect(split(names, '\\s+'), array('paginate_button', 'next'))) = 2"
    next_button = f"get(filter({link_classes}, names -> {is_next_button}), 0)"
    fetches = pages.selectExpr(
        "crawl_id",
        "fetched_at",
        "page_id",
        f"IF(page_no >= 1 AND {_RESULT_TABLE} IS NOT NULL, page_no, NULL) AS good_page",
        f"coalesce(contains({next_button}, 'disabled'), true) AS is_last",
    )
    page_stats = aggregate_by(
        fetches,
        ["crawl_id", "good_page"],
        n_fetches="count(*)",
        is_last="max_by(is_last, (fetched_at, page_id))",
    )
    crawl_stats = aggregate_by(
        page_stats,
        ["crawl_id"],
        n_fetches="sum(n_fetches)",
        n_pages="int(count(good_page))",
        last_page="coalesce(max(good_page), 0)",
        reached_end="coalesce(max_by(is_last, good_page), false)",
    )
    return crawl_stats.selectExpr(
        "crawl_id",
        "n_fetches",
        "n_pages",
        "last_page",
        "last_page - n_pages AS n_missing",
        "reached_end",
        "reached_end AND last_page = n_pages AS is_complete",
    )
