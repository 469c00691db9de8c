"""Tests for main text extraction from HTML. The pages are synthetic."""

import html
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetgauge.llm.main_text import extract_main_text, select_host_paths
from fleetgauge.llm.page_outline import Page
from fleetgauge.llm.queries import page_texts, read_table
from tests.llm.corpus import (
    row_multiset,
    collect_and_check,
    prose,
    make_arrow_table,
    with_conflicting_columns,
)


def extract_best_text(source: str) -> str:
    page = Page(source)
    return page.text_at(page.best().path) if page.best() else ""


def make_pages_df(spark, rows):
    table = make_arrow_table(rows, url=pa.string(), html=pa.string())
    return with_conflicting_columns(spark.createDataFrame(table))


def blog_page(page_id: int, article: str, comments: str) -> str:
    """Render a blog page whose CSS class names do not identify the main content."""
    return (
        f'<body class="p{page_id}"><div class="w"><div class="m"><a href="/">Home page</a></div>'
        f'<div class="x-{page_id} t{page_id}"><p>{article}</div>'
        f'<div class="y"><p>{comments}</div></div>'
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("plain  words", "plain words"),
        (
            "<p>a <b>b</b>c<br>d<p>\n e&amp;amp; &#233;&nbsp;1 < 2",
            "a bc\nd\ne&amp; é 1 < 2",
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>y -->z',
            "z",
        ),
        ('<P title="a > b">one</P></span><ul><li>two<li>three</ul>', "one\ntwo\nthree"),
        ("<table><tr><td>left<td>right</table>", "left\nright"),
        (
            "<form><div>All of the page.<button>Go</button></div></form>",
            "All of the page.",
        ),
        (
            '<div class="has-sidebar"><p>Kept.<span hidden>no</span> Too.</div>',
            "Kept. Too.",
        ),
        ("<p>cut off<a href='", "cut off"),
        ("<nav><a>only links</a></nav>", ""),
        (
            "<header>Site name</header><main><article><header><h1>Title</h1></header>"
            '<div class="body"><p>The story goes on.</p><div class="ad-slot">Buy</div><p>It ends.'
            '</div><form>Name</form><section id="comments"><p>A much longer remark by a reader.'
            '</section></article><aside>More</aside></main><div role="alert">Hi</div><footer>c',
            "Title\nThe story goes on.\nIt ends.",
        ),
    ],
)
def test_extracts_text_from_single_page(source, text):
    assert extract_best_text(source) == text


MARKUP_FRAGMENTS = '<|>|</|<p>|</p>|<div |<td>|<li>|<a>|<nav>|</div>|="|x '.split("|")


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=30).map("".join))
def test_normalizes_whitespace_for_arbitrary_markup(source):
    assert all(
        block == " ".join(block.split())
        for block in extract_best_text(source).split("\n")
    )


def test_parses_deeply_nested_and_unclosed_markup_in_linear_time():
    assert extract_best_text("<div><b>" * 30_000 + "deep" + "</i>" * 30_000) == "deep"
    assert extract_best_text("start" + '<a x="' * 50_000) == "start"


def test_decodes_numeric_character_references_of_any_length():
    assert extract_best_text(f"&#{'0' * 5000}65; &#{'9' * 5000};") == "A \ufffd"


def test_host_template_overrides_page_heuristic_when_comments_dominate(spark):
    rows = [
        (f"http://Blog.example/{n}", blog_page(n, prose(n, 80), "Nice."))
        for n in range(4)
    ]
    comment_heavy_page = blog_page(17, "Short note.", prose(9, 200))
    rows += [
        ("https://blog.example/17", comment_heavy_page),
        ("http://other.example/", comment_heavy_page),
    ]
    rows += [("http://blog.example/about", "<main>Another template.</main>")]
    text_by_url = dict(
        row_multiset(
            extract_main_text(make_pages_df(spark, rows)), "url", "text"
        ).keys()
    )
    assert text_by_url["http://Blog.example/2"] == prose(2, 80)
    assert text_by_url["https://blog.example/17"] == "Short note."
    assert text_by_url["http://other.example/"] == prose(9, 200)
    assert text_by_url["http://blog.example/about"] == "Another template."


def test_select_host_paths_breaks_ties_by_name_and_drops_rare_paths(spark):
    sources = (
        ["<main>a</main>"] * 30 + ["<div>b</div>"] * 30 + ["<section>c</section>"] * 2
    )
    host_paths_df = select_host_paths(
        make_pages_df(spark, [("http://a.example/", source) for source in sources])
    )
    assert collect_and_check(host_paths_df) == [
        {"host": "a.example", "paths": ["body div", "body main"]}
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    url = "http://a.example/"
    paragraphs = [prose(n, 50) for n in range(3000)]
    rows = [
        (None, "<p>a"),
        ("junk", "<p>b"),
        (url, None),
        (url, ""),
        (url, "c"),
        (url, "c"),
    ]
    rows.append((url, "<p>".join(paragraphs)))
    expected = ["a", "b", "", "", "c", "c", "\n".join(paragraphs)]
    assert row_multiset(
        extract_main_text(make_pages_df(spark, rows)), "text"
    ) == Counter(zip(expected))
    assert not collect_and_check(extract_main_text(make_pages_df(spark, [])))


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    pages_df = read_table(spark, sample_dir, "pages").drop("url")
    for row in collect_and_check(
        page_texts(spark, sample_dir).join(pages_df, "page_id")
    ):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row["text"] == "\n".join(filter(None, blocks)) and row["n_chars"] == len(
            row["text"]
        )
