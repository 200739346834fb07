"""Parse a web page's visible elements into a tree, tolerating malformed HTML."""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags by layout role. Regions are containers for blocks; tags outside BLOCKS are treated as inline.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
REGIONS = frozenset(
    "article aside body center dialog div footer form header main nav section td".split()
)
LISTS = frozenset("dl menu ol table ul".split())
_OTHER_BLOCKS = frozenset(
    "address blockquote caption dd details dt fieldset figcaption figure hgroup hr legend li p pre summary "
    "tbody tfoot th thead tr".split()
)
BLOCKS = HEADINGS | REGIONS | LISTS | _OTHER_BLOCKS
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})

# For elements with optional end tags: start tag -> (tags it implicitly closes, scope boundary tags).
_IMPLIED_ENDS = {
    "a": ({"a"}, BLOCKS),
    "li": ({"li"}, LISTS),
    "dd": ({"dd", "dt"}, LISTS),
    "dt": ({"dd", "dt"}, LISTS),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `content` holds its text nodes and child elements in document order."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    parent: "Element | None" = None
    content: list["Element | str"] = field(default_factory=list)

    @property
    def children(self) -> list["Element"]:
        return [node for node in self.content if not isinstance(node, str)]

    def walk(
        self, should_descend: Callable[["Element"], bool] = lambda element: True
    ) -> Iterator["Element"]:
        """Yield this element and its descendants in preorder, skipping children where `should_descend` is false."""
        stack = [self]
        while stack:
            element = stack.pop()
            yield element
            if should_descend(element):
                stack += reversed(element.children)

    def path(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, up to the body."""
        element = self
        while element is not None:
            yield element
            element = element.parent


def text_of(nodes: list[Element | str]) -> str:
    """Extract the nodes' text, separating blocks with a space and collapsing whitespace."""
    texts, stack = [], nodes[::-1]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            texts.append(node)
        elif node.tag in BLOCKS or node.tag == "br":
            stack += [" ", *reversed(node.content), " "]
        else:
            stack += reversed(node.content)
    return " ".join("".join(texts).split())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.body = self._current = Element("body")
        self._open = Counter()

    def _close(self, tags: set[str], boundary_tags: set[str] = frozenset()) -> None:
        """Close the innermost open element in `tags` and its open descendants. The search stops at `boundary_tags`."""
        if not any(self._open[tag] for tag in tags):
            return
        target = next(
            element
            for element in self._current.path()
            if element.tag in tags or element.tag in boundary_tags
        )
        while target.tag in tags and self._current is not target.parent:
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def handle_starttag(self, tag, attrs):
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCKS:
            self._close({"p"}, {"button", "noscript", "object", "svg", "template"})
            if self._current.tag in HEADINGS:
                self._close(HEADINGS)
        if tag in _IMPLIED_ENDS:
            self._close(*_IMPLIED_ENDS[tag])
        element = Element(tag, dict(attrs), self._current)
        self._current.content.append(element)
        if tag not in _VOID:
            self._current = element
            self._open[tag] += 1

    def handle_endtag(self, tag):
        if tag in ("p", "br") and not self._open[tag]:
            self._current.content.append(" ")
        self._close(HEADINGS if tag in HEADINGS else {tag})

    def handle_data(self, data):
        self._current.content.append(data)

    def parse_marked_section(self, i, report=1):
        """Parse `<![...]>` as a comment, as browsers do; some versions of the base class raise instead."""
        return self.parse_bogus_comment(i, report)


def parse_html(html: str) -> Element:
    """Parse a page and return its body, with character references decoded and the head's content included."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\ufeff"))
    builder.close()
    return builder.body
