"""A minimal element tree on top of the standard library's HTML tokenizer."""

import html
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {"br", "meta", "hr", "img", "input", "link"}


@dataclass
class Element:
    tag: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def below(self, *tags: str) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                if child.tag in tags:
                    yield child
                yield from child.below(*tags)

    def first(self, *tags: str, **attributes: str) -> "Element | None":
        return next(
            (
                node
                for node in self.below(*tags)
                if attributes.items() <= node.attributes.items()
            ),
            None,
        )

    def body_rows(self) -> list[list["Element"]]:
        body_row_ids = {
            id(row) for body in self.below("tbody") for row in body.below("tr")
        }
        return [
            cells
            for row in self.below("tr")
            if id(row) in body_row_ids and (cells := list(row.below("td")))
        ]

    def source_text(self, line_break: str) -> str:
        if self.tag == "br":
            return line_break
        return "".join(
            child if isinstance(child, str) else child.source_text(line_break)
            for child in self.children
        )

    def visible_text(self) -> str:
        return " ".join(html.unescape(self.source_text(" ")).split())

    def listed_text(self) -> str:
        return " ".join(self.source_text("; ").split())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open_elements = [Element("document")]

    def handle_starttag(self, tag, attrs):
        element = Element(
            tag, {name: html.unescape(value or "") for name, value in attrs}
        )
        self.open_elements[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.open_elements.append(element)

    def handle_endtag(self, tag):
        if tag not in VOID_TAGS:
            self.open_elements.pop()

    def handle_data(self, data):
        self.open_elements[-1].children.append(data)


def parse(markup: str | None) -> Element:
    """Parse HTML into an element tree, leaving entities in text nodes undecoded."""
    builder = _TreeBuilder()
    builder.feed((markup or "").replace("&", "&amp;"))
    return builder.open_elements[0]
