"""Tests for HTML main-text extraction. All pages and reader comments are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labor_signals.llm import queries
from labor_signals.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan

# The same page sections in several markup styles. Only the first two have semantic tags or class
# names; in the rest, content can be told from boilerplate only by the ratio heuristics.
LAYOUTS = {
    "semantic": """<header><h1>{site}</h1><p>{notice}</p></header><nav><ul>{menu}</ul></nav>
        <main><article><header><h1>{title}</h1></header>{body}<footer>{legal}</footer></article>
        <section id="comments">{comments}</section></main><aside><p>{blurb}</p></aside>
        <form><p>{notice}</p><input name=q><button>Go</button></form><footer>{legal}</footer>""",
    "classes": """<form id="frame"><div class="page has-sidebar"><div id="topMenu">{menu}</div>
        <div class="cookie-bar">{notice}</div><div class="sidebar-left"><div class="entry">
        <div class="entry-header"><h1><a href="/">{title}</a></h1></div><div class="text">{body}
        <div class="ad_slot">{blurb}</div></div></div><div class="comments">{comments}</div></div>
        <div class="site-footer">{legal}</div></div></form>""",
    "anonymous": """<div class=k><div class=q><ul>{menu}</ul></div><div class=z>{notice}</div>
        <div class=w><div class=m><h1>{title}</h1>{body}</div><div class=v>{comments}</div>
        <div class=r><p>{blurb}</p><ul>{menu}</ul></div></div><div class=f>{legal}</div></div>""",
    "table": """<table><tr><td colspan=2 class=t>{site}<tr><td class=l><ul>{menu}</ul>{blurb}
        <td><h1>{title}</h1>{body}<tr><td class=b>{legal}</table>""",
    "bare": "<div><ul>{menu}</ul></div><h1>{title}</h1>{body}<div class=z>{legal}</div>",
}
LAYOUTS |= {
    f"unnamed {name}": re.sub(" class=.", "", LAYOUTS[name])
    for name in list(LAYOUTS)[2:]
}


def random_sentences(rng: random.Random, count: int) -> str:
    clauses = (random_text(rng.random(), rng.randint(3, 8)) for _ in range(2 * count))
    return " ".join(f"{first}, {second}." for first, second in zip(clauses, clauses))


def make_synthetic_page(layout: str, seed: int) -> tuple[str, str]:
    """Return a page's HTML and its expected article text."""
    rng = random.Random(seed)
    title, heading, item, cell = (random_text(rng.random(), 3) for _ in range(4))
    paragraphs = [
        random_sentences(rng, rng.randint(2, 5)) for _ in range(rng.randint(3, 7))
    ]
    body = "".join(f"<p>{text}</p>" for text in paragraphs) + (
        f"<h2>{heading}</h2><ul><li>{item}<li>{item}</ul><div><pre>{cell}</pre></div>"
        f"<table><tr><th>{heading}<td>{cell}</table><blockquote>Yes.</blockquote>"
    )
    comments = "".join(
        f"<div class=c><b>reader{number}</b><p>{random_sentences(rng, rng.randint(1, 4))}</p></div>"
        for number in range(rng.randint(2, 30))
    )
    menu = "".join(
        f"<li><a href='/{i}'>{random_text(i, 2)}</a></li>" for i in range(12)
    )
    boilerplate = {
        name: random_sentences(rng, 2) for name in ("notice", "blurb", "legal")
    }
    sections = {
        "site": "Site",
        "title": title,
        "body": body,
        "comments": comments,
        "menu": menu,
    }
    article = [title, *paragraphs, heading, item, item, cell, heading, cell, "Yes."]
    return LAYOUTS[layout].format(**sections, **boilerplate), "\n\n".join(article)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text_in_every_layout(layout):
    for seed in range(60):
        source, article = make_synthetic_page(layout, seed)
        assert extract_page_text(source) == article


def test_query_extracts_article_text_without_shuffle(spark, small_dir):
    def extract_article(source):
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = read_stored_rows(small_dir, "pages", "page_id", "url", "html")
    result_df = queries.page_texts(spark, small_dir)
    assert_rows_equal(
        result_df,
        [
            (*page, extract_article(source), len(extract_article(source)))
            for *page, source in pages
        ],
    )
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("\ufeffjust  text", "just text"),
        (
            "<p>a &amp;lt; b&nbsp;&#x1F4C9;&eacute;&bogus; 1 < 2</p>",
            "a &lt; b 📉é&bogus; 1 < 2",
        ),
        (
            "<P>un<b>bro</b>ken<br>line<BR/> <br>next<p>open",
            "unbroken line\n\nnext\n\nopen",
        ),
        (
            '<title>t</title><script>"</p>"</script><p title="a>b">x<!-- <p>no --></p>',
            "x",
        ),
        (
            "<p>a <a href=x>link</a> stays<span hidden>no</span><svg><text>no</svg>",
            "a link stays",
        ),
        (
            "<div><p>one</p></div><div><p>two</p></div><div style='display: none'>no",
            "one\n\ntwo",
        ),
        (
            "<div>Long, longer, longest.</div><div>Short</div>",
            "Long, longer, longest.\n\nShort",
        ),
        (
            "<nav><a href=/>Home</a><main><p>After an open menu.</main>",
            "After an open menu.",
        ),
        ("<div class=ad>Buy now, today, and save!</div><article><p>Hi</article>", "Hi"),
        ("<nav>Home</nav><footer>All rights reserved.</footer>", ""),
        ("<ul><li><a href=/a>Only</a><li><a href=/b>links</a></ul>", ""),
        ("<pre>x <span class=comment># why</span></pre>", "x # why"),
        (
            "<h2 id=related-work><a href=#related-work>Work</a></h2><p>Some.",
            "Work\n\nSome.",
        ),
        (
            f"<div class=a><h1>Site</h1></div><div class=b><h1>Title</h1><div class=c>Lead.</div>"
            f"<div class=d>{'<p>One, two.' * 9}</div><div class=e>Elsewhere.</div></div>",
            "Title\n\nLead." + "\n\nOne, two." * 9,
        ),
        ("<p>cut <a href='sh", "cut"),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", "\ufffd A"),
    ],
)
def test_extracts_expected_text_from_examples(source, text):
    assert extract_page_text(source) == text


@pytest.mark.parametrize(
    "thread",
    [
        "<h2>Comments</h2><div><b>reader1</b><p>Well, I never!</div><div><p>Nor did I.</div>",
        "<section><h3>2 Responses to “Title”</h3><ol><li>Well, I never!<li>Nor I.</ol></section>",
        "<div><h2>Kommentare (1)</h2><div><h2>reader1</h2><p>Na, so etwas!</div></div>",
        "<h2>Leave a Reply</h2><p>Be kind, please.<h3>reader1</h3><p>I am.",
    ],
)
def test_removes_comment_thread_marked_only_by_heading_and_keeps_rest_of_article(
    thread,
):
    source = f"<article><h1>Title</h1><p>One, two.</p>{thread}<h2>Update</h2><p>Three.</article>"
    assert extract_page_text(source) == "Title\n\nOne, two.\n\nUpdate\n\nThree."


@pytest.mark.parametrize(
    "heading", ["Comments", "Response", "5 responses to automation"]
)
def test_keeps_article_section_with_comment_like_heading(heading):
    source = (
        f"<article><h1>3 comments</h1><h2>{heading}</h2><p>They start with #.</article>"
    )
    assert extract_page_text(source) == f"3 comments\n\n{heading}\n\nThey start with #."


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a\thref=x> </a> <li> <td> <tr> <h1> </h2> <br> <b> </b> <nav>"
            " <main> <article> </body> <script> <!-- --> <![ < > & &# ' \" = word . <hr>".split(
                " "
            )
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize(
    "unit", ["<div>word. ", "<b>word. </i>", "<p>word. <a x='", "word. <!x>"]
)
def test_deeply_nested_and_long_pages_are_not_truncated(unit):
    source = "<article>" + unit * 30_000
    assert extract_page_text(source).count("word.") >= (1 if "'" in unit else 30_000)


def test_preserves_edge_case_rows(spark):
    rows = [(1, None), (1, None), (None, ""), (2, "<p>📉 a"), (2, "<p>📉 a")]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, html string", rows)
    )
    result_df = extract_main_text(pages_df.withColumn("text", pages_df.page_id))
    expected = [(1, "", 0), (1, "", 0), (None, "", 0), (2, "📉 a", 3), (2, "📉 a", 3)]
    assert_rows_equal(result_df.select("page_id", "text", "n_chars"), expected)
    assert set(result_df.select(CONFLICTING_COLUMNS).first()) == {"mine"}
    assert extract_main_text(pages_df.limit(0)).count() == 0
