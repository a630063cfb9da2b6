"""Unit tests for the row-level column functions. All malformed text and HTML here is synthetic."""

import time
from datetime import date

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoreledger.functions import delimited, json_objects, markup, parsing, text
from tests.support.compare import collect_rows
from tests.support.tables import utc


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression over the `text` column against an {input: expected} dict."""

    def assert_evaluates_to(expression: Column | str, expected: dict) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in expected], "text string"
        ).coalesce(1)
        result_df = input_df.withColumn(
            "result", F.expr(expression) if isinstance(expression, str) else expression
        )
        assert {
            row["text"]: row["result"] for row in collect_rows(result_df)
        } == expected

    return assert_evaluates_to


def test_null_markers_require_exact_match(check):
    unchanged = {value: value for value in (" NA", "na", "0", "-")}
    check(
        parsing.null_if_missing("text"),
        unchanged | dict.fromkeys(["", "NA", "#N/A N/A", "-1.#QNAN", None]),
    )


def test_parse_number_rejects_ambiguous_and_invalid_input(check):
    valid = {
        "1,5": 1.5,
        ",5": 0.5,
        "7,": 7.0,
        " -2.170\t": -2.17,
        "+3E1": 30.0,
        "1,2e-3": 0.0012,
    }
    invalid = [
        "1.080.466.662",
        "1.234,5",
        "<0,01",
        "5d",
        "2f",
        "inf",
        "NaN",
        "0x1p3",
        "1_000",
        "1e999",
        "٣",
        ".",
        None,
    ]
    check(parsing.parse_number(F.col("text")), valid | dict.fromkeys(invalid))


def test_dates_must_be_valid_and_day_first(check):
    valid = {
        "05-03-2019": date(2019, 3, 5),
        "29-2-2020": date(2020, 2, 29),
        "1-1-1678": date(1678, 1, 1),
    }
    invalid = [
        "29-02-2021",
        "2019-03-05",
        "05/03/2019",
        "5-3-19",
        "0-1-2020",
        "1-13-2020",
        "1-1-2262",
        "1-1-2020\n",
    ]
    check(parsing.parse_dmy_date(F.col("text")), valid | dict.fromkeys(invalid))


def test_timestamps_require_seconds_and_utc_offset(check):
    valid = {
        "2026-06-01T10:00:00Z": utc(2026, 6, 1, 10),
        "2026-06-01T10:00:00-04:00": utc(2026, 6, 1, 14),
    }
    invalid = [
        "2026-06-01T10:00:00",
        "2026-06-01T10:00Z",
        "2026-02-30T10:00:00Z",
        "2026-06-01T25:00:00Z",
    ]
    check(parsing.parse_iso_timestamp(F.col("text")), valid | dict.fromkeys(invalid))


def test_keyword_match_is_literal_case_insensitive_and_accent_sensitive(check):
    matches = {
        "BAHÍA DOLCÓN": True,
        "Dolcon": False,
        "Cupralva S.A.": True,
        "sxax": False,
    }
    check(text.contains_any("text", ["Dolcón", "s.a."]), matches)


def test_folding_removes_precomposed_and_combining_accents(check):
    check(
        text.fold_case_and_accents("text"),
        {
            "Ñandú": "nandu",
            "petro\N{COMBINING ACUTE ACCENT}leo": "petroleo",
            "Ø µ": "ø µ",
        },
    )


def test_cell_text_delimits_values_and_preserves_entities(check):
    cells = {
        "<td>Agua<br>Aire<BR />Suelo": "Agua; Aire; Suelo",
        '<td title="a > b">\n <b>Flora</b> &amp;\N{NO-BREAK SPACE} fauna ': "Flora &amp; fauna",
    }
    check(markup.cell_text("text"), cells)


def test_visible_text_decodes_each_entity_once(check):
    elements = {
        "<p>A<br>B&nbsp; &#241;&#x41;&aacute;": "A B ñAá",
        "<p>&amp;lt; &nada; &": "&lt; &nada; &",
    }
    check(markup.visible_text("text"), elements)


def test_table_rows_drop_extra_cells_and_use_last_duplicate_header(check):
    table = """<table><thead><tr><th>A</th><th></th><th>A</th></tr></thead>
        <tbody><tr><td>1</td><td>2</td><td>3</td><td>4</td></tr><tr></tr><tr><td>5</td></tr></tbody>
        <tfoot><tr><td>total</td></tr></tfoot></table>"""
    check(markup.table_rows_as_maps("text"), {table: [{"": "2", "A": "3"}, {"A": "5"}]})


def test_quoted_fields_preserve_separators_and_line_breaks(check):
    fields_expr = f"transform({delimited.split_fields('record', ';')}, field -> {delimited.unquote_field('field')})"
    cases = {
        'a;"b;\r\n""c"""\r\n\n5" tubo;\n': [["a", 'b;\r\n"c"'], ['5" tubo', ""]],
        "": [],
    }
    check(
        f"transform({delimited.split_records('text', ';')}, record -> {fields_expr})",
        cases,
    )


def test_parse_as_map_requires_single_valid_json_object(check):
    valid = {' {"b": 1, "a": null}\n': ["b", "a"], "{}": [], '{"a": 1, "a": 2}': ["a"]}
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        "{},{}",
        "{}]",
        "[{}]",
        "null",
        "{'a': 1}",
        '{"a": NaN}',
        "",
        None,
    ]
    check(
        f"map_keys({json_objects.parse_as_map('text')})", valid | dict.fromkeys(invalid)
    )


def test_cell_text_delimits_only_on_bare_br_and_strips_only_markup(check):
    cells = {
        '<td>A<br class="x">B': "AB",
        "<td>A<script>x</script>B": "AxB",
        "<td>A<STYLE>b<c</style><!-- <br> -->D": "Ab<cD",
    }
    check(markup.cell_text(markup.normalize_html("text")), cells)


def test_visible_text_decodes_html5_named_entities(check):
    check(
        markup.visible_text("text"),
        {
            "<p>&lpar;&apos;&NotEqualTilde;&Afr;&amp;&#0;": "('\u2242\u0338\U0001d504&&#0;"
        },
    )


def test_nested_rows_parse_in_linear_time(spark):
    def measure_parse_seconds(n_rows: int) -> float:
        row_html = "<tr><td><table><tbody><tr><td>x</td></tr></tbody></table></td></tr>"
        html_df = spark.range(1).selectExpr(
            f"concat('<table><tbody>', repeat('{row_html}', int(id + {n_rows})), '</tbody>') AS text"
        )
        start = time.perf_counter()
        assert (
            html_df.selectExpr(f"size({markup.body_rows('text')})").first()[0]
            == 2 * n_rows
        )
        return time.perf_counter() - start

    assert 16 * measure_parse_seconds(4_000) > measure_parse_seconds(32_000)


def test_large_html_table_is_not_truncated(check):
    table = f"<table><tr><th>n</th></tr><tbody>{'<tr><td>x</td></tr>' * 30_000}<tr><td>last</td></tr></tbody></table>"
    check(
        f"slice({markup.table_rows_as_maps('text')}, 30000, 5)",
        {table: [{"n": "x"}, {"n": "last"}]},
    )
