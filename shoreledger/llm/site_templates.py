"""Main-text extraction by removing each site's template.

Each page is parsed once into text blocks and hashed element subtrees. Spark counts the distinct pages of a host that
contain each subtree, and recurring subtrees are removed from that host's pages. Pages with the same article count
once, so a page that is crawled repeatedly is not mistaken for a template.

Frequency counts miss non-recurring boilerplate, such as a rotating advert or the menu of a host seen only once. Blocks
that the page's own markup identifies as non-article content are therefore removed as well.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoreledger.llm.documents import text_or_empty
from shoreledger.llm.page_outline import coverage_mask, parse_outline
from shoreledger.llm.tasks import split_batches, to_strings, configure_arrow_batch_size
from shoreledger.llm.url_filter import url_host
from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import (
    skew_join,
    bloom_filter_join,
    partial_broadcast_join,
)
from shoreledger.sources.workspace import staged

# Entries found on at least this share of a host's pages are joined to all its pages as one array; the threshold keeps it
# small. Other entries are joined only to the pages that contain them. This affects performance, not results.
_HOST_WIDE_SHARE = 0.01

_SUBTREE_TYPE = pa.struct(
    {
        "key": pa.int64(),
        "first": pa.int32(),
        "end": pa.int32(),
        "touches_core": pa.bool_(),
    }
)
_OUTLINE_TYPE = pa.struct(
    {
        "blocks": pa.list_(pa.string()),
        "is_chrome": pa.list_(pa.bool_()),
        "is_core": pa.list_(pa.bool_()),
        "subtrees": pa.list_(_SUBTREE_TYPE),
        "declares_article": pa.bool_(),
        "content_key": pa.int64(),
    }
)


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying a subtree as part of its host's template.

    A subtree must occur on at least `min_pages` distinct pages, regardless of host size. Articles quote and repeat each
    other, so a subtree in a page's core content must also occur on `core_min_share` of the host's pages, and one in a
    declared article on `article_min_pages` pages. If `trust_markup` is False, only recurring blocks are removed.
    """

    min_pages: int = 3
    core_min_share: float = 0.8
    article_min_pages: int = 5
    trust_markup: bool = True


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return `page_id`, `url`, the main `text` extracted from `html`, and removed character counts for each input row.

    `n_template_chars` counts characters removed as recurring, and `n_markup_chars` those additionally removed based on
    markup. Blocks are joined with a single space. Null html yields empty text, a page without a host has no template,
    duplicate rows are preserved, and empty input yields no rows.
    """
    configure_arrow_batch_size(pages.sparkSession)
    outlines = staged(page_outlines(pages))
    entries = staged(template_entries(outlines, rules))

    def strip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stripped = [
                _strip_boilerplate(
                    outline.as_py(),
                    (
                        template.values.to_numpy()
                        if template.is_valid
                        else np.empty(0, int)
                    ),
                    rules,
                )
                for outline, template in zip(batch["outline"], batch["template"])
            ]
            results = dict(
                zip(
                    ("text", "n_template_chars", "n_markup_chars"),
                    map(list, zip(*stripped)),
                )
            )
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"], **results}
            )

    output_schema = "page_id long, url string, text string, n_template_chars long, n_markup_chars long"
    return _with_templates(outlines, entries).mapInArrow(strip_batches, output_schema)


def page_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page's HTML and return `page_id`, `url`, `host` and `outline`."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            outlines = pa.array(
                [parse_outline(html) for html in to_strings(batch["html"])],
                _OUTLINE_TYPE,
            )
            yield batch.drop_columns("html").append_column("outline", outlines)

    pages_with_host = pages.select(
        F.col("page_id").cast("long"),
        "url",
        url_host(F.col("url")).alias("host"),
        text_or_empty("html"),
    )
    output_schema = pa.schema(
        {
            "page_id": pa.int64(),
            "url": pa.string(),
            "host": pa.string(),
            "outline": _OUTLINE_TYPE,
        }
    )
    return pages_with_host.mapInArrow(parse_batches, from_arrow_schema(output_schema))


def template_entries(
    outlines: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return one row per `host` and template `entry`, with an `is_host_wide` flag and the host's `n_rows`.

    An entry is a non-negative subtree key. A subtree frequent enough to be removed even inside an article gets a
    second entry, the bitwise complement of its key.
    """
    pages = outlines.where("host <> ''").select("host", "outline.*")
    distinct_pages_sql = "count(DISTINCT content_key)"
    occurrences = pages.select(
        "host",
        "content_key",
        "declares_article",
        F.explode("subtrees.key").alias("key"),
    )
    subtree_counts = aggregate_by(
        occurrences,
        ["host", "key"],
        n=distinct_pages_sql,
        is_declared="bool_or(declares_article)",
    )
    n = F.col("n")
    n_pages = F.col("n_pages")
    key = F.col("key")
    host_counts = aggregate_by(
        pages, ["host"], n_pages=distinct_pages_sql, n_rows="count(*)"
    )
    frequent_subtrees = skew_join(
        subtree_counts.where(n >= rules.min_pages), host_counts, ["host"]
    )
    meets_core_threshold = (n >= rules.core_min_share * n_pages) & (
        (n >= rules.article_min_pages) | ~F.col("is_declared")
    )
    entries = F.when(meets_core_threshold, F.array(key, F.bitwise_not(key))).otherwise(
        F.array(key)
    )
    is_host_wide = (n >= _HOST_WIDE_SHARE * n_pages).alias("is_host_wide")
    return frequent_subtrees.select(
        "host", "n_rows", is_host_wide, F.explode(entries).alias("entry")
    )


def _with_templates(outlines: DataFrame, entries: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `outline` and a sorted `template` array containing at least the page's own entries.

    A host's full template grows with the host, so it is never collected into one row. Page ids may be null or duplicated,
    so the join key is a hash of the page's subtrees. A hash collision only adds unused entries from the same host.
    """
    # Explode a one-element array so that Spark does not recompute the hash for every subtree.
    pages = outlines.withColumn(
        "page_key", F.explode(F.array(F.xxhash64("outline.subtrees")))
    )
    page_subtrees = pages.select(
        "host", "page_key", F.inline("outline.subtrees")
    ).selectExpr("host", "page_key", "if(touches_core, ~key, key) AS entry")
    page_level_entries = entries.where("NOT is_host_wide").select("host", "entry")
    matched_entries = bloom_filter_join(
        page_subtrees, page_level_entries, ["host", "entry"], "inner"
    )
    by_page = staged(
        aggregate_by(
            matched_entries, ["host", "page_key"], of_page="collect_set(entry)"
        )
    )
    by_host = staged(
        aggregate_by(
            entries.where("is_host_wide"),
            ["host", "n_rows"],
            of_host="collect_list(entry)",
        )
    )

    joined = partial_broadcast_join(
        bloom_filter_join(pages, by_page, ["host", "page_key"]),
        by_host,
        ["host"],
        "n_rows",
    )
    template_sql = (
        "sort_array(concat(nvl(of_host, array()), nvl(of_page, array()))) AS template"
    )
    return joined.selectExpr("page_id", "url", "outline", template_sql)


def _strip_boilerplate(
    outline: dict, template: np.ndarray, rules: TemplateRules
) -> tuple[str, int, int]:
    """Return an outline's main text and the character counts removed by template matching and by markup."""
    blocks = outline["blocks"]
    subtrees = outline["subtrees"]
    lengths = np.array([len(block) for block in blocks], int)
    is_core = np.array(outline["is_core"], bool)
    lookup_keys = np.array(
        [
            ~subtree["key"] if subtree["touches_core"] else subtree["key"]
            for subtree in subtrees
        ],
        int,
    )
    in_template = np.searchsorted(
        template, lookup_keys, side="right"
    ) > np.searchsorted(template, lookup_keys)
    ranges = [
        (subtree["first"], subtree["end"])
        for subtree, is_match in zip(subtrees, in_template)
        if is_match
    ]
    template_mask = np.array(coverage_mask(len(blocks), ranges), bool)
    is_chrome = np.array(outline["is_chrome"], bool)
    # If most of a declared article or the entire page recurs, the host has near-duplicates of it, so keep the core content.
    is_near_duplicate = (
        outline["declares_article"]
        and 2 * lengths[template_mask & is_core].sum() > lengths[is_core].sum()
    )
    if is_near_duplicate or (template_mask | is_chrome).all():
        template_mask &= ~is_core
    markup_mask = is_chrome & ~template_mask & rules.trust_markup
    text = " ".join(
        block
        for block, is_removed in zip(blocks, template_mask | markup_mask)
        if not is_removed
    )
    return text, int(lengths[template_mask].sum()), int(lengths[markup_mask].sum())
