"""Test that operator results are unchanged when lookup tables are too large to broadcast."""

import pytest

from shoreledger.llm.decontamination import drop_contaminated
from shoreledger.llm.exact_dedup import drop_exact_duplicates
from shoreledger.llm.line_dedup import dedup_lines
from shoreledger.llm.site_templates import TemplateRules, extract_main_text
from shoreledger.llm.url_filter import ALLOW, BLOCK, filter_allowed_pages
from shoreledger.operators.joins import LOOKUP_BYTES_SETTING
from tests.llm.support import (
    sorted_rows,
    make_documents_df,
    prose,
    table,
    with_clashing_columns,
)
from tests.support.plans import count_shuffled_rows


@pytest.fixture(autouse=True)
def small_broadcasts(many_tasks, configure):
    """Limit the broadcast size to one Bloom filter block, or about ten rows."""
    configure({LOOKUP_BYTES_SETTING: "600"})


def test_drops_exact_duplicates(spark):
    unique_rows = [(n, prose(n, 9)) for n in range(100, 300)] + [
        (None, "no id"),
        (100, "a shared id"),
    ]
    canonical_rows = [(n, f"copy {n - 20}") for n in range(20, 40)] + [(41, None)]
    duplicate_rows = [(n, f"COPY {n}") for n in range(20)] + [
        (None, "copy 3"),
        (40, ""),
        *canonical_rows,
    ]
    docs_df = make_documents_df(spark, unique_rows + canonical_rows + duplicate_rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted_rows(deduped_df, "doc_id", "text") == sorted_rows(
        unique_rows + canonical_rows
    )


def test_keeps_clean_documents_without_shuffling_them(spark, configure):
    question = prose("question", 12)
    clean_rows = [(n, prose(n, 9)) for n in range(500)] + [
        (None, "no id"),
        (0, None),
        (0, None),
    ]
    contaminated_rows = [(n or None, f"{n} {question}") for n in range(30)]
    benchmark_df = table(spark, [(1, question)], item_id="int64", text="string")
    configure({"spark.sql.adaptive.enabled": "false"})
    clean_df = drop_contaminated(
        make_documents_df(spark, clean_rows + contaminated_rows), benchmark_df
    )
    assert (
        len(contaminated_rows)
        <= count_shuffled_rows(clean_df, "row")
        < len(contaminated_rows) + 5
    )
    assert sorted_rows(clean_df, "doc_id", "text") == sorted_rows(clean_rows)


def test_removes_near_duplicate_lines(spark):
    lines = [prose(n, 12) for n in range(60)]
    unique_lines = [prose(100 + n, 12) for n in range(20)]
    near_duplicates = [
        (100 + n, f"{line[:9]}#{line[9:]}\nown line {n}\n{unique_lines[n]}")
        for n, line in enumerate(lines[:20])
    ]
    # The numbered lines have at least ten characters and are connected by single edits, so only the first is kept.
    expected = [
        *enumerate(lines),
        (100, f"own line 0\n{unique_lines[0]}"),
        *enumerate(unique_lines[1:], start=101),
    ]
    assert sorted_rows(
        dedup_lines(make_documents_df(spark, [*enumerate(lines), *near_duplicates])),
        "doc_id",
        "text",
    ) == sorted_rows(expected)


@pytest.mark.parametrize(("default", "listed"), [(ALLOW, BLOCK), (BLOCK, ALLOW)])
def test_applies_large_url_rule_list(spark, default, listed):
    rules_df = table(
        spark,
        [(f"site{n}.example/", listed) for n in range(30)],
        rule="string",
        verdict="string",
    )
    urls = [f"http://www.site{n}.example/page" for n in range(90)] + [None]
    allowed_df = filter_allowed_pages(
        with_clashing_columns(table(spark, zip(urls), url="string")), rules_df, default
    )
    assert sorted_rows(allowed_df, "url") == sorted_rows(
        zip(urls[30:] if default == ALLOW else urls[:30])
    )


def test_removes_hot_host_template_without_shuffling_its_pages(spark, configure):
    hosts = ["hot"] * 100 + [f"small{n}" for n in range(20)] * 3
    rows = [
        (
            n,
            f"http://{host}.example/",
            f"<div>Menu of {host}</div><div><p>{prose(n, 20)}</p></div>",
        )
        for n, host in enumerate(hosts)
    ]
    configure({"spark.sql.adaptive.enabled": "false"})
    pages_df = table(spark, rows, page_id="int64", url="string", html="string")
    extracted_df = extract_main_text(pages_df, TemplateRules(trust_markup=False))
    assert count_shuffled_rows(extracted_df, "outline") == 60
    assert sorted_rows(extracted_df, "page_id", "text") == sorted_rows(
        (n, prose(n, 20)) for n in range(len(hosts))
    )
