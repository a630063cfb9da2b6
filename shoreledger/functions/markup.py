"""SQL expressions for parsing browser-serialized HTML: well nested, with every element closed and `tbody` explicit.

Preprocess pages with `normalize_html`. Elements are represented as HTML strings starting at their opening tag.
"""

from collections.abc import Sequence
from html.entities import html5, name2codepoint

from shoreledger.functions.sql import let, literal, literals, zip_to_map

# Tag body patterns. The first allows '<' and '>' in quoted attribute values; the plain variant does not.
_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_PLAIN_TAG_BODY = r"""(?:[^<>"']++|"[^<>"]*+"|'[^<>']*+')*+"""
_TAG = literal(rf"<[A-Za-z/!?]{_TAG_BODY}>")
_ANY_LINE_BREAK = literal(rf"(?i)<br(?=[\s/>]){_TAG_BODY}>")
_BARE_LINE_BREAK = literal(r"(?i)<br\s*+/?\s*+>")

# Pages are tokenized into comments, scripts or styles, runs that need no escaping, other tags, and unmatched brackets.
_SCRIPT_OR_STYLE = rf"<(script|style)(?=[\s>]){_TAG_BODY}>(.*?)(?:</\1\s*>|\z)"
_PLAIN_TAG = rf"<(?!!--|(?:script|style)[\s>])[a-z/!?]{_PLAIN_TAG_BODY}>"
_TOKEN = literal(
    rf"(?is)<!--.*?(?:-->|\z)|{_SCRIPT_OR_STYLE}|(?:[^<]++|{_PLAIN_TAG})++|<[a-z/!?]{_TAG_BODY}>?|<"
)

# A Unicode noncharacter replaces '<' in scripts and styles until the surrounding tags have been stripped.
_BRACKET_PLACEHOLDER = literal("\ufdd0")

_WHITESPACE = literal(r"(?U)\s+")
_HEADING = literal(r"(?is)<(h[123])[\s>].*?</\1\s*>")
_ENTITY = literal(r"^&(#\d{1,7}|#[xX]\p{XDigit}{1,6}|\w+);")

# Entity names and values as hex-encoded UTF-8. Spark map lookups are linear, so common legacy entities come first.
_ENTITY_NAMES = sorted(
    (name[:-1] for name in html5 if name[-1] == ";"),
    key=lambda name: name not in name2codepoint,
)
_NAMED_ENTITIES = literal(
    ",".join(
        f"{name.encode().hex()}:{html5[name + ';'].encode().hex()}".upper()
        for name in _ENTITY_NAMES
    )
)

# The nesting depth of each entry in `_pieces`, derived from the number of preceding opening tags.
_PIECE_INDICES = "transform(_pieces, (_piece, _at) -> _at)"
_TAGS_WITH_DEPTH = f"""concat(
    transform(filter({_PIECE_INDICES}, _at -> NOT startswith(_pieces[_at], '/')),
        (_at, _n_opened) -> named_struct('level', 2 * _n_opened - _at, 'at', _at, 'opens', true)),
    transform(filter({_PIECE_INDICES}, _at -> startswith(_pieces[_at], '/')),
        (_at, _n_closed) -> named_struct('level', _at - 2 * _n_closed - 1, 'at', _at, 'opens', false)))"""


def normalize_html(html: str) -> str:
    """Remove or escape content that could be mistaken for a tag.

    Strips comments, escapes angle brackets in attribute values, and keeps script and style content as text.
    """
    script_text = f"replace(regexp_extract(_token, {literal('(?is)^' + _SCRIPT_OR_STYLE)}, 2), '<', {_BRACKET_PLACEHOLDER})"
    escaped_body = "replace(replace(substr(_token, 2, length(_token) - 2), '<', '&lt;'), '>', '&gt;')"
    normalized_token = f"""CASE WHEN NOT startswith(_token, '<') OR _token = '<' THEN _token
                     WHEN startswith(_token, '<!--') THEN ''
                     WHEN _token RLIKE {literal("(?i)^" + _PLAIN_TAG)} THEN _token
                     WHEN _token RLIKE {literal("(?is)^" + _SCRIPT_OR_STYLE)} THEN {script_text}
                     ELSE concat('<', {escaped_body}, '>') END"""
    return f"array_join(transform(regexp_extract_all({html}, {_TOKEN}, 0), _token -> {normalized_token}), '')"


def elements_by_id(html: str, tag: str, ids: Sequence[str]) -> str:
    """Return an array with the first `tag` element exactly matching each ID, with null for IDs that are not found."""
    matches = f"""transform(
        transform(array({literals(ids)}), _id -> int(array_position(_ids, _id))),
        _start -> IF(_start > 0, {_extract_element_at("_start")}, NULL))"""
    piece_id = get_attribute("concat('<', _piece)", "id")
    return let(
        "_pieces",
        _split_on_tag(html, tag),
        let("_ids", f"transform(_pieces, _piece -> {piece_id})", matches),
    )


def first_element(html: str, tag: str) -> str:
    """Return the first `tag` element including its descendants, or null."""
    return let(
        "_pieces",
        _split_on_tag(html, tag),
        f"IF(size(_pieces) > 0, {_extract_element_at('1')}, NULL)",
    )


def all_elements(html: str, tag: str) -> str:
    """Return an array of all `tag` elements in document order, including nested ones."""
    is_flat = "size(filter(_pieces, (_piece, _at) -> startswith(_piece, '/') = (_at % 2 = 0))) = 0"
    flat_elements = "transform(filter(_pieces, _piece -> NOT startswith(_piece, '/')), _piece -> concat('<', _piece))"
    # At a given depth, each opening tag is followed by its matching closing tag.
    end_index = (
        "IF(get(_tags, _n + 1).level = _tag.level, _tags[_n + 1].at, size(_pieces))"
    )
    spans = f"transform(_tags, (_tag, _n) -> named_struct('at', _tag.at, 'opens', _tag.opens, 'end', {end_index}))"
    sorted_spans = let(
        "_tags",
        f"sort_array({_TAGS_WITH_DEPTH})",
        f"sort_array(filter({spans}, _span -> _span.opens))",
    )
    nested_elements = f"transform({sorted_spans}, _span -> {_concat_pieces('sequence(_span.at, _span.end - 1)')})"
    return let(
        "_pieces",
        _split_on_tag(html, tag),
        f"IF({is_flat}, {flat_elements}, {nested_elements})",
    )


def first_heading(html: str) -> str:
    """Return the first h1, h2 or h3 element, or null."""
    return f"regexp_substr({html}, {_HEADING})"


def opening_tags(html: str, tag: str) -> str:
    """Return an array of the opening tags of all `tag` elements."""
    pattern = rf"(?i)<{tag}(?=[\s>]){_TAG_BODY}>"
    return f"regexp_extract_all({html}, {literal(pattern)}, 0)"


def get_attribute(element: str, name: str) -> str:
    """Return the undecoded value of the named attribute, or null if it is missing."""
    attribute_pattern = (
        r"""\s++[^\s=>]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
    )
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    pattern = rf"(?i)^<\w++(?:{attribute_pattern})*?\s++{name}\s*+=\s*+{value_pattern}"
    return f"get(regexp_extract_all({element}, {literal(pattern)}, 1), 0)"


def body_rows(table: str) -> str:
    """Return each `tbody` row as an array of `td` elements, skipping rows that have none."""
    rows = all_elements(_inner_html(table, "tbody"), "tr")
    return f"filter(transform({rows}, _row -> {all_elements('_row', 'td')}), _cells -> size(_cells) > 0)"


def header_texts(table: str) -> str:
    """Return the `cell_text` of every `th` in the table."""
    return f"transform({all_elements(table, 'th')}, _cell -> {cell_text('_cell')})"


def table_rows_as_maps(table: str) -> str:
    """Return the table's `body_rows` as maps from header text to cell text."""
    cell_texts = f"transform({body_rows(table)}, _cells -> transform(_cells, _cell -> {cell_text('_cell')}))"
    return let(
        "_headers",
        header_texts(table),
        f"transform({cell_texts}, _texts -> {zip_to_map('_headers', '_texts')})",
    )


def cell_text(element: str) -> str:
    """Extract a cell's text, replacing `<br>` with '; ' to keep listed values separate. Entities are not decoded."""
    return _collapse_whitespace(_strip_tags(element, _BARE_LINE_BREAK, "; "))


def visible_text(element: str) -> str:
    """Extract an element's text as a single line, with tags stripped and entities decoded."""
    return _collapse_whitespace(decoded(_strip_tags(element, _ANY_LINE_BREAK, " ")))


def decoded(text: str) -> str:
    """Decode named and numeric HTML entities in a single pass. Unknown entities are left unchanged."""
    code_point = f"""CASE WHEN _name ILIKE '#x%' THEN int(conv(substr(_name, 3), 16, 10))
                          ELSE int(substr(_name, 2)) END"""
    is_valid_code = (
        f"_code BETWEEN 1 AND {0x10FFFF} AND _code NOT BETWEEN {0xD800} AND {0xDFFF}"
    )
    numeric_char = let(
        "_code",
        code_point,
        f"IF({is_valid_code}, decode(unhex(lpad(hex(_code), 8, '0')), 'UTF-32'), NULL)",
    )
    named_char = (
        f"string(unhex(try_element_at(str_to_map({_NAMED_ENTITIES}), hex(_name))))"
    )
    character = f"CASE WHEN startswith(_name, '#') THEN {numeric_char} WHEN _name <> '' THEN {named_char} END"
    replacement = f"coalesce({character} || substr(_part, length(_name) + 3), _part)"
    decoded_part = let("_name", f"regexp_extract(_part, {_ENTITY}, 1)", replacement)
    return f"array_join(transform(split({text}, '(?=&)'), _part -> IF(startswith(_part, '&'), {decoded_part}, _part)), '')"


def _strip_tags(html: str, line_break_pattern: str, replacement: str) -> str:
    text = f"regexp_replace(regexp_replace({html}, {line_break_pattern}, {literal(replacement)}), {_TAG}, '')"
    return f"replace({text}, {_BRACKET_PLACEHOLDER}, '<')"


def _collapse_whitespace(text: str) -> str:
    return f"trim(regexp_replace({text}, {_WHITESPACE}, ' '))"


def _split_on_tag(html: str, tag: str) -> str:
    """Split on the '<' of each opening or closing `tag`, dropping leading content. Closing pieces start with '/'."""
    boundary = literal(rf"<(?=/?(?i:{tag})[\s>])")
    return f"filter(split({html}, {boundary}), (_piece, _at) -> _at > 0)"


def _extract_element_at(start: str) -> str:
    """Extract the element at 1-based position `start` in `_pieces` by scanning until the nesting depth returns to 0."""
    n_pieces = f"""aggregate(
        slice(_pieces, {start} + 1, size(_pieces)),
        named_struct('depth', 1, 'taken', 1),
        (_walk, _next) -> IF(_walk.depth = 0, _walk,
            named_struct('depth', _walk.depth + IF(startswith(_next, '/'), -1, 1), 'taken', _walk.taken + 1)),
        _walk -> _walk.taken - IF(_walk.depth = 0, 1, 0))"""
    return f"concat('<', array_join(slice(_pieces, {start}, {n_pieces}), '<'))"


def _inner_html(html: str, tag: str) -> str:
    """Concatenate the markup inside all `tag` elements without duplicating nested content."""
    inner_indices = f"sort_array(filter({_TAGS_WITH_DEPTH}, _tag -> _tag.opens OR _tag.level > 0).at)"
    return let("_pieces", _split_on_tag(html, tag), _concat_pieces(inner_indices))


def _concat_pieces(indices: str) -> str:
    """Rebuild markup from the `_pieces` at `indices`. Unlike `slice`, this has no cost for unselected pieces."""
    return f"concat('<', array_join(transform({indices}, _at -> _pieces[_at]), '<'))"
