"""Structural heuristics for detecting headlines, comments and teasers that no tag or class name identifies."""

import re
from collections import defaultdict
from collections.abc import Callable

from dosemart.llm.html_tree import BLOCKS, HEADINGS, REGIONS, Element, text_of

_ENTRY_TAGS = REGIONS - {"td"} | {"li"}
_MAX_BYLINE_CHARACTERS = 80

# Matches a numeric date, a date with a month name, a time of day, or a relative time such as "3 hours ago".
_DATE = re.compile(
    r"\d[-./]\d\d?[-./]\d|\d\.? \w+\.? \d{4}|\w \d\d?, \d{4}|\d:\d\d|\d \w+ ago"
)


def mark_headline(body: Element, title: str) -> None:
    """Promote the longest heading that appears in the page title to `h1`, and retag earlier headings as `h2`.

    Does nothing if an existing `h1` is at least as long, since site names are shorter than headlines.
    """
    headings = [
        element
        for element in body.walk(lambda node: node.tag not in HEADINGS)
        if element.tag in HEADINGS
    ]
    texts = [text_of([heading]) for heading in headings]
    headline = max((text for text in texts if text in title), key=len, default="")
    has_long_h1 = any(
        node.tag == "h1" and len(text) >= len(headline)
        for node, text in zip(headings, texts, strict=True)
    )
    # The title may also include site and section names, but they must total less than twice the headline's length.
    if 3 * len(headline) > len(title) and not has_long_h1:
        headline_index = min(
            range(len(texts)), key=lambda i: (texts[i] != headline, headings[i].tag)
        )
        for heading in headings[:headline_index]:
            heading.tag = "h2"
        headings[headline_index].tag = "h1"


def _extract_byline(
    entry: Element, count_chars: Callable[[Element], int]
) -> list[Element | str]:
    """Return the nodes before an entry's last block or first long block, provided they start with a short element."""
    nodes = [
        node
        for node in entry.content
        if (node.strip() if isinstance(node, str) else count_chars(node))
    ]
    length, end = 0, 0
    for index, node in enumerate(nodes):
        if length > _MAX_BYLINE_CHARACTERS:
            break
        if not isinstance(node, str) and node.tag in BLOCKS:
            end = index
        length += len(node.strip()) if isinstance(node, str) else count_chars(node)
    return nodes[:end] if end and not isinstance(nodes[0], str) else []


def _is_dated(byline: list[Element | str]) -> bool:
    elements = (
        descendant
        for node in byline
        if not isinstance(node, str)
        for descendant in node.walk()
    )
    return any(element.tag == "time" for element in elements) or bool(
        _DATE.search(text_of(byline))
    )


def _is_section_start(element: Element) -> bool:
    """Return whether an element is a heading without a link or timestamp, or a paragraph without markup."""
    if element.tag in HEADINGS:
        return not any(child.tag in ("a", "time") for child in element.children)
    return (
        element.tag == "p"
        and not element.children
        and "class" not in element.attributes
    )


def find_bylined_entries(
    parent: Element, count_chars: Callable[[Element], int]
) -> tuple[list[Element], bool]:
    """Return the children that look like comments or teasers, and whether all of them are dated.

    Requires at least two children with the same structure, each starting with a name, a date or a linked heading.
    """
    candidates = [
        child
        for child in parent.children
        if child.tag in _ENTRY_TAGS and len(child.content) > 1
    ]
    bylines_by_signature = defaultdict(dict)
    for entry in candidates:
        if (byline := _extract_byline(entry, count_chars)) and not _is_section_start(
            byline[0]
        ):
            first_class = (entry.attributes.get("class") or "").partition(" ")[0]
            bylines_by_signature[entry.tag, first_class, byline[0].tag][entry] = byline
    bylines = max(bylines_by_signature.values(), key=len, default={})
    return (
        (list(bylines), all(map(_is_dated, bylines.values())))
        if len(bylines) > 1
        else ([], False)
    )
