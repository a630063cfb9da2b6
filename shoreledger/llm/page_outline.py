"""Parse a possibly malformed HTML page into text blocks and hashed element subtrees in linear time."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

import xxhash

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# Non-rendered raw text elements, mapped to the pattern that matches the end of their content.
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}

# Void elements have no content; block-level elements start a new text block.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)

# Open block elements that each start tag closes implicitly. Other block-level start tags close only a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related share sharing sidebar social sponsor sponsored subscribe toolbar topbar""".split()
)


class Subtree(NamedTuple):
    """An element spanning the block range [`first`, `end`). `key` hashes its tags and text, ignoring attributes."""

    key: int
    first: int
    end: int
    touches_core: bool


class Outline(NamedTuple):
    """A page's text blocks and subtrees.

    `is_core` flags the main content: the article if `declares_article` is set, otherwise the element with the most
    non-link text. `is_chrome` flags blocks identified as boilerplate from the markup alone, and `content_key` hashes
    the text of all non-boilerplate blocks.
    """

    blocks: list[str]
    is_chrome: list[bool]
    is_core: list[bool]
    subtrees: list[Subtree]
    declares_article: bool
    content_key: int


@dataclass
class _Element:
    name: str
    first: int
    block_depth: int = 0
    is_chrome: bool = False
    is_muted: bool = False
    is_article: bool = False
    is_main: bool = False
    has_headline: bool = False
    has_content: bool = False
    end: int = 0
    key: int = 0
    prose: int = 0
    parts: list[str] = field(default_factory=list)


def parse_outline(page: str) -> Outline:
    """Parse a page into an `Outline`, decoding character references and collapsing whitespace in each block."""
    blocks, is_link, elements = _OutlineParser().read(page)

    def build_block_mask(selected: list[_Element]) -> list[bool]:
        return coverage_mask(len(blocks), [(e.first, e.end) for e in selected])

    is_boilerplate = build_block_mask([e for e in elements if e.is_chrome])
    content_cumsum = list(
        accumulate((not boilerplate for boilerplate in is_boilerplate), initial=0)
    )
    candidates = [
        e for e in elements if content_cumsum[e.end] > content_cumsum[e.first]
    ]
    article_elements = _find_article_elements(candidates)
    article_mask = build_block_mask(
        article_elements or sorted(candidates, key=lambda e: e.prose)[-1:]
    )
    # If the article is inferred rather than declared, only link-only blocks outside it are added to the boilerplate.
    is_boilerplate = [
        boilerplate or (not in_article and (link_only or bool(article_elements)))
        for boilerplate, in_article, link_only in zip(
            is_boilerplate, article_mask, is_link
        )
    ]

    is_core = [
        in_article and not boilerplate
        for in_article, boilerplate in zip(article_mask, is_boilerplate)
    ]
    core_cumsum = list(accumulate(is_core, initial=0))
    subtrees = [
        Subtree(e.key, e.first, e.end, core_cumsum[e.end] > core_cumsum[e.first])
        for e in elements
    ]
    content = [
        block for block, boilerplate in zip(blocks, is_boilerplate) if not boilerplate
    ]
    return Outline(
        blocks,
        is_boilerplate,
        is_core,
        subtrees,
        bool(article_elements),
        _hashed(content),
    )


def _find_article_elements(candidates: list[_Element]) -> list[_Element]:
    """Return the elements marked up as the article, plus the preceding headline if none of them contains one."""
    articles = [e for e in candidates if e.is_article]
    articles_with_headline = [e for e in articles if e.has_headline]
    selected = (
        articles_with_headline or [e for e in candidates if e.is_main] or articles
    )
    if not selected or any(e.has_headline for e in selected):
        return selected
    return (
        selected
        + [e for e in candidates if e.name == "h1" and e.end <= selected[0].first][-1:]
    )


def coverage_mask(n_blocks: int, ranges: list[tuple[int, int]]) -> list[bool]:
    """Return a boolean mask of the blocks covered by at least one of the half-open ranges."""
    deltas = [0] * (n_blocks + 1)
    for start, end in ranges:
        deltas[start] += 1
        deltas[end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]


class _OutlineParser:
    """Single-page HTML parser that tracks open elements on a stack."""

    def __init__(self):
        self._stack = [_Element("body", 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._n_linked = 0
        self._blocks: list[str] = []
        self._is_link: list[bool] = []
        self._n_chars_before = [0]
        self._closed: list[_Element] = []

    def read(self, page: str) -> tuple[list[str], list[bool], list[_Element]]:
        """Return the text blocks, a link-only flag for each, and the non-empty block elements in post-order."""
        pos = 0
        while markup := _MARKUP.search(page, pos):
            self._text(page[pos : markup.start()])
            pos = markup.end()
            name = (markup[2] or "").lower()
            if name in _RAW_TEXT_END and not markup[1] and not markup[3].endswith("/"):
                pos = _RAW_TEXT_END[name].search(page, pos).start()
            elif name == "br":
                self._text(" ")
            elif name not in ("", "html", "head", "body"):
                self._end_tag(name) if markup[1] else self._start_tag(name, markup[3])
        self._text(page[pos:])
        self._close_from(0)
        for element in self._closed:
            # Avoid false positives: a page-level wrapper may be a form, or be named after a sidebar it contains.
            n_chars = (
                self._n_chars_before[element.end] - self._n_chars_before[element.first]
            )
            is_most_of_page = (
                element.has_headline and 2 * n_chars > self._n_chars_before[-1]
            )
            element.is_chrome &= not (element.has_content or is_most_of_page)
        return self._blocks, self._is_link, self._closed

    def _text(self, text: str) -> None:
        if text and not self._stack[-1].is_muted:
            self._run.append(
                html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._n_linked += (
                sum(map(str.isalnum, self._run[-1])) if self._depths["a"] else 0
            )

    def _start_tag(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            while self._innermost_block().name in _IMPLIED_END_TAGS.get(name, ("p",)):
                self._close_from(self._stack[-1].block_depth)
            self._end_block()
        if name in _VOID_TAGS or (name not in _BLOCK_TAGS and attributes.endswith("/")):
            return
        parent, depth = self._stack[-1], len(self._stack)
        element = _Element(
            name,
            len(self._blocks),
            depth if name in _BLOCK_TAGS else parent.block_depth,
        )
        _classify_element(
            element,
            attributes,
            within_article=bool(self._depths["article"] or self._depths["main"]),
        )
        # Suppress inline boilerplate now: it shares a block with other text, so it cannot be removed later.
        element.is_muted = name not in _BLOCK_TAGS and (
            element.is_chrome or parent.is_muted
        )
        element.is_chrome |= parent.is_muted
        self._depths[name].append(depth)
        self._stack.append(element)

    def _end_tag(self, name: str) -> None:
        depths = self._depths[name]
        if depths and (
            name in _BLOCK_TAGS
            or depths[-1] > self._stack[-1].block_depth
            or self._stack[depths[-1]].is_muted
        ):
            self._close_from(depths[-1])
        elif name == "p":
            self._end_block()

    def _innermost_block(self) -> _Element:
        return self._stack[self._stack[-1].block_depth]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._run).split()):
            element = self._innermost_block()
            element.parts.append(text)
            # A paragraph's non-link text counts toward the content score of its parent container.
            container = self._stack[
                self._stack[max(element.block_depth - 1, 0)].block_depth
            ]
            (element if element.name in ("div", "td") else container).prose += (
                len(text) - self._n_linked
            )
            self._blocks.append(text)
            self._is_link.append(0 < self._n_linked == sum(map(str.isalnum, text)))
            self._n_chars_before.append(self._n_chars_before[-1] + len(text))
        self._run, self._n_linked = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            is_block = self._stack[-1].block_depth == len(self._stack) - 1
            if is_block:
                self._end_block()
            element = self._stack.pop()
            del self._depths[element.name][-1:]
            if is_block and element.parts:
                element.end, element.key = len(self._blocks), _hashed(
                    [element.name, *element.parts]
                )
                element.has_headline |= element.name == "h1"
                element.has_content |= element.is_main or (
                    element.is_article and element.has_headline
                )
                self._closed.append(element)
                if self._stack:
                    parent = self._innermost_block()
                    parent.parts.append(str(element.key))
                    parent.has_headline |= element.has_headline
                    parent.has_content |= element.has_content


def _classify_element(element: _Element, attributes: str, within_article: bool) -> None:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    words = {
        word.lower()
        for word in _LABEL_WORD.findall(
            f"{attrs.get('class', '')} {attrs.get('id', '')}"
        )
    }
    role = attrs.get("role", "").lower()
    element.is_article = (
        "article" in (element.name, role) or attrs.get("itemprop") == "articleBody"
    )
    element.is_main = "main" in (element.name, role)
    element.is_chrome = (
        element.name in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_WORDS)
        or (not within_article and (element.name == "header" or "header" in words))
        or "hidden" in attrs
        or bool(_INVISIBLE_STYLE.search(attrs.get("style", "")))
    )


def _hashed(parts: list[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(parts).encode(errors="replace")) >> 1
