"""Main content extraction from web pages using composite text density.

The metric comes from Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011), and
favors subtrees with a lot of text and few tags or links. Density alone cannot distinguish a long comment
or notice from an article, so elements explicitly marked up as boilerplate are pruned first, and those
that only structurally resemble boilerplate are down-weighted.
"""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from dosemart.llm.documents import map_texts
from dosemart.llm.html_tree import (
    BLOCKS,
    HEADINGS,
    LISTS,
    REGIONS,
    Element,
    parse_html,
    text_of,
)
from dosemart.llm.page_shapes import mark_headline, find_bylined_entries

# Tags that render no body text, followed by the tags, ARIA roles and class/id keywords used to detect boilerplate.
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noembed noframes noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies copyright footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion replies reply respond responses".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

_COMMENT_HEADING = re.compile(
    r"(?i)[\W\d]*(reader comments|comments?|replies|leave a (comment|reply))[\W\d]*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Link density above which a region or list is treated as a menu.
_MENU_LINK_SHARE = 0.7
# Fraction of the densest region's density sum needed to include another region. Ignored if the former has the headline.
_EXTRA_REGION_SHARE = 0.5

# Density sum multipliers for likely boilerplate: widgets (regions with controls, a menu or a copyright notice)
# and threads of comments or teasers.
_WIDGET_WEIGHT = 0.3
_THREAD_WEIGHT = 0.05
_CONTROL_TAGS = frozenset("button form select textarea".split())
_COPYRIGHT = re.compile(r"(?i)\s*(©|\(c\) \d{4}|copyright\W+\d{4})")

# Minimum text length for a region with a headline to count as a full article rather than just its header.
_BODY_CHARACTERS = 300
_HEADLINE_WEIGHT = 3.0

# A wrapper with fewer characters than this outside its entries is treated as part of the thread.
_CAPTION_CHARACTERS = 60

# An article never extends beyond one of these elements.
_SCOPES = ("article", "main", "body")


@dataclass(slots=True)
class SubtreeStats:
    """Aggregate text, link and density statistics for an element's subtree."""

    characters: int = 0
    link_characters: int = 0
    tags: int = 0
    links: int = 0
    has_headline: bool = False
    has_article: bool = False
    has_main: bool = False
    density: float = 0.0
    density_sum: float = 0.0
    weight: float = 1.0

    @property
    def standing(self) -> float:
        return self.weight * self.density_sum


def composite_density(subtree: SubtreeStats, page_link_ratio: float) -> float:
    """Compute characters per tag, penalized by the ratios of link text and link tags. Zero counts are clamped to 1."""
    if not subtree.characters:
        return 0.0
    tags = max(subtree.tags, 1)
    links = max(subtree.links, 1)
    link_characters = max(subtree.link_characters, 1)
    non_link_characters = max(subtree.characters - subtree.link_characters, 1)
    base = math.log(
        subtree.characters * (link_characters / non_link_characters + page_link_ratio)
        + math.e
    )
    return (
        subtree.characters
        / tags
        * math.log(subtree.characters / link_characters * tags / links, base)
    )


def _count_direct_characters(element: Element) -> int:
    return sum(len(node.strip()) for node in element.content if isinstance(node, str))


def _compute_subtree_stats(body: Element) -> dict[Element, SubtreeStats]:
    stats = {}
    for element in reversed(list(body.walk())):
        stats[element] = subtree = SubtreeStats(
            characters=_count_direct_characters(element),
            has_headline=element.tag == "h1",
            has_article=element.tag == "article",
            has_main="main" in (element.tag, element.attributes.get("role")),
        )
        for child in element.children:
            child_stats = stats[child]
            subtree.characters += child_stats.characters
            subtree.link_characters += child_stats.link_characters
            subtree.tags += child_stats.tags + 1
            subtree.links += child_stats.links
            subtree.has_headline |= child_stats.has_headline
            subtree.has_article |= child_stats.has_article
            subtree.has_main |= child_stats.has_main
        if element.tag == "a" and "href" in element.attributes:
            subtree.link_characters = subtree.characters
            subtree.links = max(subtree.links, 1)
    return stats


def _add_densities(
    stats: dict[Element, SubtreeStats],
    page_link_ratio: float,
    penalties: dict[Element, float],
) -> None:
    """Set densities and weights in place. `stats` must list children before their parents.

    An element's direct text counts as an extra child. A penalized element is excluded from its parent's
    density sum, and its weight propagates to its descendants.
    """
    for element, subtree in stats.items():
        subtree.density = composite_density(subtree, page_link_ratio)
        subtree.density_sum = composite_density(
            SubtreeStats(_count_direct_characters(element)), page_link_ratio
        )
        subtree.density_sum += sum(
            stats[child].density for child in element.children if child not in penalties
        )
    for element, subtree in reversed(stats.items()):
        if element.parent:
            subtree.weight = min(
                penalties.get(element, 1.0), stats[element.parent].weight
            )


def _is_invisible(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in _INVISIBLE_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(attributes.get("style") or ""))
    )


def _class_and_id_words(element: Element) -> set[str]:
    """Tokenize an element's classes and, for regions and lists, its id. Other ids may just repeat a heading."""
    names = _STATE_CLASS.sub("", element.attributes.get("class") or "")
    if element.tag in REGIONS or element.tag in LISTS:
        names += " " + (element.attributes.get("id") or "")
    return {word.lower() for word in _NAME_WORD.findall(names)}


def _has_comment_heading(element: Element) -> bool:
    headings = (child for child in element.children[:1] if child.tag in HEADINGS)
    return element.tag in REGIONS and any(
        _COMMENT_HEADING.fullmatch(text_of([heading])) for heading in headings
    )


def _is_article_header(header: Element, subtree: SubtreeStats) -> bool:
    """Return whether a header belongs to an article rather than to the page."""
    if any(ancestor.tag in ("article", "main") for ancestor in header.path()):
        return True
    if not subtree.has_headline:
        return False
    wrapper = header.parent
    has_article_keyword = bool(
        (_class_and_id_words(header) | _class_and_id_words(wrapper)) & _ARTICLE_WORDS
    )
    has_sibling_paragraphs = wrapper.tag != "body" and any(
        child.tag == "p" for child in wrapper.children
    )
    return has_article_keyword or has_sibling_paragraphs


def _has_most_text(subtree: SubtreeStats, page_stats: SubtreeStats) -> bool:
    return (
        2 * (subtree.characters - subtree.link_characters)
        > page_stats.characters - page_stats.link_characters
    )


def _is_boilerplate(
    element: Element, subtree: SubtreeStats, page_stats: SubtreeStats
) -> bool:
    words = _class_and_id_words(element) if element.attributes else set()
    if subtree.has_main:
        return False
    if not subtree.has_headline and (
        words & _COMMENT_WORDS or _has_comment_heading(element)
    ):
        return True
    article_signals = (
        subtree.has_headline + subtree.has_article + _has_most_text(subtree, page_stats)
    )
    # Treat this as an article wrapper regardless of its class, id or role.
    if article_signals >= 2 and element.tag not in ("aside", "nav"):
        return False
    if element.tag == "header" or "header" in words:
        return not _is_article_header(element, subtree)
    role = element.attributes.get("role")
    return (
        element.tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or bool(words & _BOILERPLATE_WORDS)
    )


def _is_menu(element: Element, subtree: SubtreeStats, page_stats: SubtreeStats) -> bool:
    if subtree.links == 1:
        is_container = element.tag in REGIONS and element.tag != "td"
        return (
            is_container
            and subtree.link_characters == subtree.characters
            and not subtree.has_headline
        )
    is_link_heavy = subtree.link_characters > _MENU_LINK_SHARE * subtree.characters
    return (
        is_link_heavy
        and element.tag in REGIONS | LISTS
        and not _has_most_text(subtree, page_stats)
    )


def _find_widgets(
    stats: dict[Element, SubtreeStats], ui_elements: list[Element]
) -> list[Element]:
    """Find regions without the headline that directly wrap one of `ui_elements` or a copyright notice."""
    notices = [
        element
        for element in stats
        if element.content
        and isinstance(element.content[0], str)
        and _COPYRIGHT.match(element.content[0])
    ]
    wrappers = [node.parent for node in ui_elements] + [
        node if node.tag in REGIONS else node.parent for node in notices
    ]
    regions = (
        wrapper if wrapper.tag in REGIONS else wrapper.parent for wrapper in wrappers
    )
    return [
        node
        for node in regions
        if node in stats and node.tag not in _SCOPES and not stats[node].has_headline
    ]


def _find_threads(stats: dict[Element, SubtreeStats]) -> dict[Element, bool]:
    """Map bylined entries (or their wrapper, if it has little other text) to whether they are all dated."""
    threads = {}
    for element, subtree in stats.items():
        if element.tag in REGIONS or element.tag in LISTS:
            entries, is_dated = find_bylined_entries(
                element, lambda node: stats[node].characters
            )
            are_sections = not is_dated and any(
                child.tag == "h1" for child in element.children
            )
            if are_sections or any(stats[entry].has_headline for entry in entries):
                continue
            other_chars = subtree.characters - sum(
                stats[entry].characters for entry in entries
            )
            is_wrapper = (
                entries
                and other_chars < _CAPTION_CHARACTERS
                and element.parent
                and not subtree.has_headline
            )
            threads |= dict.fromkeys([element] if is_wrapper else entries, is_dated)
    return threads


def _prune_elements(
    root: Element, should_prune: Callable[[Element], bool]
) -> list[Element]:
    pruned = []
    for element in root.walk():
        for index, node in enumerate(element.content):
            if not isinstance(node, str) and should_prune(node):
                element.content[index] = " " if node.tag in BLOCKS else ""
                pruned.append(node)
    return pruned


def _is_continuation(region: Element, other: Element) -> bool:
    """Return whether `other` is a sibling section with the same tag and class, or sibling text in a shared wrapper."""
    if other.parent is None or other.parent is not region.parent:
        return False
    if other.tag not in REGIONS:
        return other.parent.tag != "body"
    classes = region.attributes.get("class")
    return (other.tag, other.attributes.get("class")) == (region.tag, classes) and bool(
        classes or region.tag == "section"
    )


def _find_densest_region(stats: dict[Element, SubtreeStats]) -> Element:
    """Return the region with the highest weighted density sum, or its enclosing `article` element if there is one.

    All regions are candidates. Those with a headline and body text, or inside an `article` with both, are boosted.
    """
    articles = {}
    for element in stats:
        articles[element] = (
            element if element.tag == "article" else articles.get(element.parent)
        )

    def has_body(region: Element) -> bool:
        return (
            stats[region].characters - stats[region].link_characters >= _BODY_CHARACTERS
        )

    def score_region(region: Element) -> tuple[float, int]:
        subtree, article = stats[region], articles[region]
        has_direct_headline = region.parent and any(
            child.tag == "h1" for child in region.children
        )
        is_in_full_article = (
            article and stats[article].has_headline and has_body(article)
        )
        should_boost = is_in_full_article or (has_direct_headline and has_body(region))
        return (
            subtree.standing * (_HEADLINE_WEIGHT if should_boost else 1),
            -subtree.tags,
        )

    densest = max(
        (element for element in stats if element.tag in REGIONS), key=score_region
    )
    return articles[densest] or densest


def _find_lead_elements(
    region: Element, stats: dict[Element, SubtreeStats]
) -> list[Element]:
    """Return the nearest preceding element containing the headline, plus any unpenalized elements in between.

    If that element contains links, only its headline is kept. Directly under `body`, anything but a bare `h1`
    is treated as the site header. In both cases an `article` element is kept in full, unless its headline
    is a link, which indicates a teaser.
    """
    intervening = []
    for ancestor in region.path():
        if stats[ancestor].has_headline or ancestor.tag in _SCOPES:
            return []
        siblings = ancestor.parent.children
        is_top_level = ancestor.parent.tag == "body"
        for sibling in reversed(siblings[: siblings.index(ancestor)]):
            subtree = stats[sibling]
            if sibling.tag == "h1" or (
                subtree.has_headline and (sibling.tag == "article" or not is_top_level)
            ):
                headlines = [
                    node
                    for node in sibling.walk()
                    if node.tag == "h1" and not stats[node].links
                ]
                keep_subtree = (
                    sibling.tag == "h1"
                    or not subtree.links
                    or (sibling.tag == "article" and headlines)
                )
                return intervening + ([sibling] if keep_subtree else headlines)
            if subtree.weight == 1 and not is_top_level:
                intervening.append(sibling)
    return []


def _find_article_regions(stats: dict[Element, SubtreeStats]) -> list[Element]:
    """Return the densest region and the other regions of the same article, in document order."""
    densest = _find_densest_region(stats)
    # Use the lowest density on the path to the article as the cutoff: sparser subtrees should hold no more of it.
    threshold = min(stats[ancestor].density for ancestor in densest.path())
    min_density_sum = (
        math.inf
        if stats[densest].has_headline
        else _EXTRA_REGION_SHARE * stats[densest].density_sum
    )
    scope = next(
        ancestor
        for ancestor in densest.path()
        if ancestor.tag in _SCOPES or stats[ancestor].has_headline
    )
    ancestors = set(densest.path()) - {densest}
    lead_elements = set(_find_lead_elements(densest, stats))

    def is_dense(element: Element) -> bool:
        return stats[element].density >= threshold

    def is_content(element: Element) -> bool:
        if element is densest or element in lead_elements:
            return True
        is_candidate = (
            element.tag in REGIONS and stats[element].density_sum >= min_density_sum
        )
        meets_min_weight = stats[element].weight >= stats[densest].weight
        is_extra_region = (
            is_candidate
            and meets_min_weight
            and is_dense(element)
            and element not in ancestors
        )
        return is_extra_region or _is_continuation(densest, element)

    def should_descend(element: Element) -> bool:
        return (is_dense(element) or stats[element].has_headline) and not is_content(
            element
        )

    return list(filter(is_content, scope.walk(should_descend)))


def _find_trailing_threads(
    region: Element, threads: dict[Element, bool], stats: dict[Element, SubtreeStats]
) -> set[Element]:
    """Return the dated threads after a region's last paragraph, or an empty set if they are its only content."""
    trailing = set()
    for element in reversed(list(region.walk(lambda node: not threads.get(node)))):
        if threads.get(element):
            trailing.add(element)
        elif (
            element.tag not in HEADINGS
            and _count_direct_characters(element)
            and stats[element].weight == 1
        ):
            return trailing
    return set()


def main_text(html: str) -> str:
    """Extract a page's article text in document order, collapsing each run of whitespace to a single space."""
    body = parse_html(html)
    pruned = _prune_elements(body, _is_invisible)
    mark_headline(
        body, text_of([element for element in pruned if element.tag == "title"][:1])
    )
    initial_stats = _compute_subtree_stats(body)
    page_stats = initial_stats[body]
    pruned += _prune_elements(
        body,
        lambda element: _is_boilerplate(element, initial_stats[element], page_stats),
    )
    stats = _compute_subtree_stats(body)
    if stats[body].characters == stats[body].link_characters:
        return ""

    menus = {
        element
        for element, subtree in stats.items()
        if _is_menu(element, subtree, stats[body])
    } - {body}
    ui_elements = [menu for menu in menus if stats[menu].links > 1]
    ui_elements += [node for node in pruned if node.tag in _CONTROL_TAGS]
    threads = _find_threads(stats)
    penalties = dict.fromkeys(
        _find_widgets(stats, ui_elements), _WIDGET_WEIGHT
    ) | dict.fromkeys(threads, _THREAD_WEIGHT)
    _add_densities(stats, page_stats.link_characters / page_stats.characters, penalties)
    _prune_elements(body, menus.__contains__)

    article = Element(
        "div",
        content=_find_article_regions(
            {element: stats[element] for element in body.walk()}
        ),
    )
    if threads:
        _prune_elements(
            article, _find_trailing_threads(article, threads, stats).__contains__
        )
    return text_of([article])


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array(map(main_text, pages.to_pylist()), pa.string(), size=len(pages))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or overwrite `text` with the main content extracted from the full `html`. Requires no shuffle.

    Rows are processed independently, with no limit on length or nesting depth. The text is empty if the page
    is null, empty, or only links and boilerplate. Ties between equally dense regions are broken by fewest tags,
    then by document order.
    """
    return pages.withColumn("text", map_texts(_main_texts, "string", "html"))
