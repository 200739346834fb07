"""Tests for main text extraction using synthetic HTML pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dosemart.llm.main_text import (
    SubtreeStats,
    composite_density,
    extract_main_text,
    main_text,
)
from tests.llm.corpus import documents, make_edge_case_documents, make_random_text

FIRST = make_random_text(1, 60)
SECOND = make_random_text(2, 40)
OTHER = make_random_text(3, 12)
BODY = f"<p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
ARTICLE = f"Title {FIRST} Yes. {SECOND}"
HTML_FRAGMENTS = (
    "<p>|</p>|<div>|</div>|<td>|<h1>|<article>|<main>|<a href>|<![|<!--|<|&#|x".split(
        "|"
    )
)
HTML_FRAGMENTS += "<li>|<title>x</title>|<h2>|<form>|<button>|</button>|©|<div><time>x</time><p>x</p></div>".split(
    "|"
)
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(8))


def test_links_and_tags_reduce_density():
    baseline_density = composite_density(SubtreeStats(characters=400, tags=2), 0.1)
    assert (
        baseline_density
        > composite_density(SubtreeStats(characters=400, tags=20), 0.1)
        > 0
    )
    assert baseline_density > 10 * composite_density(
        SubtreeStats(characters=400, link_characters=300, tags=2, links=2), 0.1
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{LINKS}</ul></div><div>{OTHER}</div><div><h1>Title</h1>{BODY}</div><div>All rights kept</div>",
        f"<div><h1>Title</h1><div>{BODY}</div></div><div><div>{OTHER}</div><ul>{LINKS}</ul></div>",
        f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{BODY}<td>{OTHER}</table>",
        f"<div><h1>Title</h1>{BODY}</div><div><ul>{LINKS}</ul><p>{make_random_text(4, 80)}</p></div>",
        f"<p>{OTHER}</p><div><h1>Title</h1><section><p>{FIRST}</section><section><p>Yes.</section><p>{SECOND}</div>",
    ],
)
def test_finds_article_by_density_without_semantic_markup(page):
    assert main_text(page) == ARTICLE


def test_extracts_article_split_across_two_dense_regions():
    page = f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div><div>Buy now</div><div>{BODY}</div></div>"
    assert main_text(page) == " ".join([FIRST, "Yes.", SECOND] * 2)


@pytest.mark.parametrize(
    "furniture",
    [
        f"<header><h1>Site</h1><p>{OTHER}</p></header>",
        f"<nav>{OTHER}</nav><aside>{BODY}{BODY}</aside><footer>{OTHER}</footer>",
        f'<div class="cookie-notice">{OTHER}</div><div id="sideBar ad">{BODY}</div>',
        f"<form><label>{OTHER}</label><input><button>Send</button></form>",
        f'<section id="comments"><article>{BODY * 5}</article></section>',
        f"<div><h3>12 Comments</h3>{BODY * 5}</div>",
        f'<script>var end = "</p>";</script><style>p {{}}</style><!-- {OTHER} --><div hidden>{BODY * 3}</div>',
    ],
)
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_removes_boilerplate_regardless_of_length(furniture, tag):
    page = f"<html><head><title>Tab</title></head><body>{furniture}<{tag}><h1>Title</h1>{BODY}</{tag}></body></html>"
    assert main_text(page) == ARTICLE


def test_removes_boilerplate_inside_article_but_keeps_article_header():
    boilerplate = f'<div class="ad">{OTHER}</div><ul>{LINKS}</ul><div class="comments">{BODY}</div>'
    assert (
        main_text(
            f"<article><header><h1>Title</h1></header><div>{BODY}</div>{boilerplate}</article>"
        )
        == ARTICLE
    )
    assert (
        main_text(f"<div><header><h1>Title</h1></header>{BODY}{boilerplate}</div>")
        == ARTICLE
    )


@pytest.mark.parametrize(
    "wrapper", ["form", 'div class="sidebar-layout"', 'div class="has-comments"']
)
def test_article_wrapper_is_not_treated_as_boilerplate(wrapper):
    assert main_text(f"<{wrapper}><div><h1>Title</h1>{BODY}</div>") == ARTICLE


def render_entries(template: str) -> str:
    return "".join(template.format(make_random_text(10 + i, 90)) for i in range(6))


DATED_COMMENTS = render_entries("<li><b>Ana</b> <time>3 May 2021</time><p>{}</p></li>")


@pytest.mark.parametrize(
    "beside",
    [
        f"<div><ol>{DATED_COMMENTS}</ol></div>",
        f"<div>{render_entries('<div><div><a href=/u>Ana</a> 2021-05-03</div><p>{}</p><a href=#>Answer</a></div>')}</div>",
        f"<div><h3>Your views</h3>{render_entries('<div><span>Ana</span><p>{}</p></div>')}</div>",
        f"<div>{render_entries('<div><h4><a href=/t>Also new</a></h4><p>{}</p></div>')}</div>",
        f"<div><p>{make_random_text(4, 150)}</p><button>Agree</button></div>",
        f"<div><p>{make_random_text(4, 150)}</p><ul>{LINKS}</ul></div>",
        f"<div><p>&copy; 2021 {make_random_text(4, 150)}</p></div>",
    ],
    ids=["dated", "linked names", "names", "teasers", "notice", "sidebar", "footer"],
)
def test_detects_unlabelled_boilerplate_by_structure_even_if_longer_than_article(
    beside,
):
    assert (
        main_text(f"<div><div><h1>Title</h1></div><div>{BODY}</div></div>{beside}")
        == ARTICLE
    )
    assert main_text(f"<div>{beside}<div>{BODY}</div></div>") == ARTICLE.removeprefix(
        "Title "
    )


def test_dated_entries_are_removed_after_article_but_kept_as_main_content():
    thread = f"<ol>{DATED_COMMENTS}</ol>"
    assert main_text(f"<article><h1>Title</h1>{BODY}{thread}</article>") == ARTICLE
    for page in (f"<h1>Title</h1>{thread}", f"<h1>Title</h1>{thread}{BODY}"):
        assert main_text(f"<article>{page}</article>").count("Ana") == 6


@pytest.mark.parametrize(
    "shape",
    ["<section><h2>Step</h2><p>{}</p></section>", "<div><b>Step</b><p>{}</p></div>"],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_sections_with_same_structure_are_not_treated_as_comment_thread(shape, tag):
    expected = f"{ARTICLE} {render_entries('Step {} ')}".strip()
    assert (
        main_text(
            f"<{tag}><h1>Title</h1>{BODY}{render_entries(shape)}</{tag}><div>{OTHER}</div>"
        )
        == expected
    )
    expected = f"Title {render_entries('Step {} ')}".strip()
    assert (
        main_text(
            f"<{tag}><h1>Title</h1>{render_entries(shape)}</{tag}><div>{OTHER}</div>"
        )
        == expected
    )


def test_removes_link_only_div_but_keeps_link_only_paragraph_and_headline():
    link = "<a href=/>Title</a>"
    assert (
        main_text(
            f"<div><div><h1>{link}</h1></div>{BODY}<div>{link}</div><p>{link}</div>"
        )
        == f"{ARTICLE} Title"
    )


def test_distinguishes_headline_from_site_name():
    page = f"<title>Title | Us</title><div><h1>Us</h1></div><div><div><h2>Title</h2></div><div>{BODY}</div></div>"
    assert main_text(page) == ARTICLE
    assert (
        main_text(
            f"<div><h1>Us</h1><p>{OTHER}</p></div><div><h2>Title</h2>{BODY}</div>"
        )
        == ARTICLE
    )


def test_keeps_lead_paragraph_between_headline_and_nested_body():
    page = f"<main><h1>Title</h1><p>{OTHER}</p><div><div>{BODY}</div></div></main>"
    assert main_text(page) == ARTICLE.replace("Title", f"Title {OTHER}")


@pytest.mark.parametrize("headline", ["Also new", "<a href=/t>Also new</a>"])
def test_prefers_denser_story_over_teaser_in_article_element(headline):
    teaser = f"<article><h1>{headline}</h1><p>{OTHER}</p></article>"
    story = f"<div><h1>Title</h1>{BODY}</div>"
    assert main_text(teaser + story) == main_text(story + teaser) == ARTICLE
    assert main_text(f"<div>{BODY}</div>{teaser}") == ARTICLE.removeprefix("Title ")


@pytest.mark.parametrize("author", ["Ana", "<a href=/u>Ana</a>"])
@pytest.mark.parametrize("tag", ["body", "main", "div"])
def test_keeps_headline_and_lead_when_body_is_sibling_of_article_element(tag, author):
    page = f"<{tag}><article><h1>Title</h1><p>{OTHER} {author}</p></article><div>{BODY}</div></{tag}>"
    assert main_text(page) == ARTICLE.replace("Title", f"Title {OTHER} Ana")


def test_prefers_article_element_with_nested_body_over_slightly_denser_region():
    article = f"<article><header><h1>Title</h1></header><div>{BODY}</div></article>"
    assert (
        main_text(f"<div><p>{make_random_text(4, 150)}</p></div>{article}") == ARTICLE
    )


def test_handles_html_entities_whitespace_and_unclosed_tags():
    page = "<article><p><b>A &amp;\n\t B<br>c&#233;<i>d</i><p>&lt;e&gt;&nbsp; <a href=/>f</a><ul><li>g<li>h</article>i"
    assert main_text(page) == "A & B céd <e> f g h"


@pytest.mark.parametrize(
    "page", ["", " ", "<p></p>", f"<ul>{LINKS}</ul>", "<footer>Only this</footer>"]
)
def test_returns_empty_string_for_page_without_article(page):
    assert main_text(page) == ""


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("<p>word" * 20_000) == " ".join(["word"] * 20_000)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_main_text_for_every_row(spark):
    rows = [*make_edge_case_documents(), (1, f"<nav>{OTHER}</nav><h1>Title</h1>{BODY}")]
    pages_df = documents(spark, rows).selectExpr("*", "text AS html")
    assert [row.text for row in extract_main_text(pages_df).collect()] == [
        main_text(html or "") for _, html in rows
    ]
