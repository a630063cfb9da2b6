"""Test main-text extraction and boilerplate removal. All pages, including the malformed ones, are synthetic."""

import time

import pytest

from shoreledger.llm.page_outline import parse_outline
from shoreledger.llm.site_templates import TemplateRules, extract_main_text
from shoreledger.operators.joins import LOOKUP_BYTES_SETTING
from tests.llm.support import sorted_rows, prose, table, with_clashing_columns

FULL_PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>t="</p><p>no";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li>Home<li>About</ul></nav>
<div id="cookieNotice">No</div>
<div class="with-sidebar"><main><article class="post tag-social"><header><h1>Title</h1></header><p>One.</p>
<div class="ad-slot">Buy</div><p>Two <span class="share">Share <b>it</b></span>three.</p><form>Mail <input></form>
<footer>Tags</footer><section id="comments"><article><p>First!</p></article></section></article>
<article><h2>Teaser</h2></article></main><aside>More</aside></div><div>Stray</div><footer>&copy; Site</footer>"""


def extract_main_texts(
    spark, pages: list[tuple], rules: TemplateRules = TemplateRules()
) -> list[str]:
    """Return the main text of each (url, html) pair, in input order."""
    pages_df = table(
        spark,
        [(n, *page) for n, page in enumerate(pages)],
        page_id="int64",
        url="string",
        html="string",
    )
    return [
        text
        for _, text in sorted(
            sorted_rows(
                extract_main_text(with_clashing_columns(pages_df), rules),
                "page_id",
                "text",
            )
        )
    ]


def make_unlabelled_page(*paragraphs: str, number: int = 0) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f'<div class="x{number}"><a href="/{number}">Start</a> <a>Shop</a></div><div>{body}</div><div>Imprint</div>'


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (FULL_PAGE, "Title|One.|Two three."),
        (
            "<article><h1>A</h1><p><b>B<br><p>C</p>D</p>E</article><footer>F",
            "A|B|C|D|E",
        ),
        (
            "<p>un<i>cut</i>  &amp;lt;\n&#241;&#x41;&nbsp;&amp &am &lpar;<br/>x",
            "uncut &lt; ñA & &am ( x",
        ),
        ("<p title='</p> >' a=b>1 < 2<!-- <p>no --> <3<!-- open", "1 < 2 <3"),
        (
            "<h1>Lead</h1><div>By</div><article><p>Body</article><h1>Later</h1>",
            "Lead|Body",
        ),
        ("<form><nav>No</nav><h1>All in</h1><p>one form</p></form>", "All in|one form"),
        (
            "<table><tr><td>a<td>b<tr><td><p>c</table><ul><li class=ad>no<li>d</ul>",
            "a|b|c|d",
        ),
        (
            '<p hidden>no<p style="DISPLAY: none">no<p class="download shadow">yes<button>no</button><svg/>!',
            "yes!",
        ),
        ("<p>a</p>b<a class=ad><div>no</div></a>c", "a|b|c"),
        (f"<P>&#{'9' * 5000};</DIV></P><a href='", "\N{REPLACEMENT CHARACTER}"),
        (
            "<div><a>Start</a> | <a>Shop</a></div><div><p>The story<p><a>Source</a></div><div>By <a>me</a>",
            "The story|Source|By me",
        ),
        ("plain text", "plain text"),
        ("", ""),
    ],
    ids=lambda text: text[:24],
)
def test_extracts_content_blocks_from_markup(page, expected):
    outline = parse_outline(page)
    assert (
        "|".join(
            block
            for block, is_boilerplate in zip(outline.blocks, outline.is_chrome)
            if not is_boilerplate
        )
        == expected
    )


@pytest.mark.parametrize(
    "piece", ["<div>x", "<b>x</i>", "<p><b>x", "<a b='", "<!-- ", "<article>x"]
)
def test_parsing_takes_linear_time(piece):
    def measure_seconds(n_repeats: int) -> float:
        start = time.process_time()
        parse_outline(piece * n_repeats)
        return time.process_time() - start

    assert measure_seconds(32_000) < 0.1 + 24 * measure_seconds(4_000)


def test_removes_only_boilerplate_repeated_within_a_host(spark, without_broadcasts):
    articles = [prose(n, 40) for n in range(60)]
    quotes = [["A line that many stories quote."] * (n % 3 == 0) for n in range(60)]
    pages = [
        (
            f"http://HOT.example/{n}",
            make_unlabelled_page(articles[n], *quotes[n], "Follow us", number=n),
        )
        for n in range(60)
    ]
    expected = [" ".join([articles[n], *quotes[n]]) for n in range(60)]
    for url in [
        "http://small.example/1",
        "http://small.example/2",
        None,
        None,
        None,
        "no host",
    ]:
        pages.append((url, make_unlabelled_page(prose(len(pages), 40))))
        expected.append(f"Start Shop {prose(len(expected), 40)} Imprint")
    assert (
        extract_main_texts(spark, pages, TemplateRules(trust_markup=False)) == expected
    )


@pytest.mark.parametrize(
    "lookup_bytes", ["1000000", "600", "-1"], ids=["broadcast", "filtered", "shuffled"]
)
def test_removes_template_from_small_section_of_large_host(
    spark, many_tasks, configure, lookup_bytes
):
    configure({LOOKUP_BYTES_SETTING: lookup_bytes})
    quote = "A line that the whole section quotes."
    rows = []
    expected = []
    asides = ["Tide tables"] * 50 + ["On three pages"] * 3 + ["On two pages"] * 2
    for n, aside in enumerate(asides + [""] * (10_000 - len(asides))):
        paragraphs = [prose(n, 12), *[quote] * (n < 50)]
        page_id = n // 2 or None
        rows.append(
            (
                page_id,
                f"http://hot.example/{n}",
                f"{make_unlabelled_page(*paragraphs)}<div>{aside}</div>",
            )
        )
        expected.append(
            (page_id, " ".join(paragraphs + [aside] * (aside == "On two pages")))
        )
    rows += [rows[7], (7, "http://other.example/", rows[7][2])]
    expected += [expected[7], (7, f"Start Shop {expected[7][1]} Imprint Tide tables")]
    pages_df = table(spark, rows, page_id="int64", url="string", html="string")
    assert sorted_rows(
        extract_main_text(pages_df, TemplateRules(trust_markup=False)),
        "page_id",
        "text",
    ) == sorted_rows(expected)


def test_article_duplicates_and_revisions_are_not_treated_as_templates(spark):
    article = prose(1, 50)
    long_article = [prose(n, 30) for n in range(4000)]
    pages = [
        (
            "http://copies.example/",
            f"<article><p>{article}</p></article><div>Visitor {n}</div>",
        )
        for n in range(9)
    ]
    pages += [
        (f"http://versions.example/{n}", f"<main><p>{article}<p>Edit {n}</main>")
        for n in range(9)
    ]
    pages += [
        ("http://odd.example/", html)
        for html in (None, "", "<nav>x</nav>", "<p>".join(long_article))
    ]
    expected = (
        [article] * 9
        + [f"{article} Edit {n}" for n in range(9)]
        + ["", "", "", " ".join(long_article)]
    )
    assert extract_main_texts(spark, pages) == expected


def test_removes_template_longer_than_article(spark):
    pages = [
        (
            f"http://a.example/{n}",
            f"<div><p>{prose(0, 200)}</p></div><div><p>Story {n}</p></div>",
        )
        for n in range(6)
    ]
    pages += [
        (f"http://b.example/{n}", f"<p>{prose(0, 200)}</p><p>Story {n}</p>")
        for n in range(3)
    ]
    assert extract_main_texts(spark, pages) == [
        f"Story {n}" for n in [*range(6), *range(3)]
    ]
