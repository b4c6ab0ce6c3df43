"""Tests that main text extraction keeps only the article content. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest

from duecourse.llm.queries import main_text
from duecourse.llm.site_templates import extract_main_text, find_templates
from tests.comparison import assert_same_rows
from tests.llm.corpora import generate_text, table

LONG_TEXT = generate_text(1, 50_000)
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "bare &amp; plain": "bare & plain",
    "<p> a\n\t b&#33; <b>c</b>d<br>e<p>&lt;f&gt; 📦": "a b! cd e\n<f> 📦",
    "<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>": "one\ntwo\na\nb",
    '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x --><p a=">">y': "y",
    "<header>h</header><nav>n</nav><aside>s</aside><form>f</form><p>x<footer>f</footer>": "x",
    '<div class="cookie-notice">c</div><p>x</p><div id=comments><article>r</article></div>': "x",
    "<p>before</p><article><header><h1>T</h1></header>x <button>b</button>y</article>": "T\nx y",
    '<form><div class="sidebar-wrap"><main>x<p hidden>h</main></div></form>': "x",
    '<div><a href="/">Home</a> | <a href="/b">Blog</a></div><p>See <a href="/c">it</a>': "See it",
    "<div><h1>T</h1><p>the story itself</p></div><div><p>a remark</p></div>": "T\nthe story itself",
    "<div><h1>A long title</h1></div><div><p>one</p></div><p>two</p>": "A long title\none\ntwo",
    "</div></p>1 < 2 <i>never closed": "1 < 2 never closed",
    "<div>" * 5000 + LONG_TEXT: LONG_TEXT,
}


def collect_main_text(spark, rows: list[tuple]) -> list:
    pages_df = table(spark, "page_id long, url string, html string", rows)
    return extract_main_text(pages_df, find_templates(pages_df)).collect()


def test_extracts_text_from_pages_with_null_url(spark):
    rows = [
        (page_id or None, None, page) for page_id, page in enumerate(SINGLE_PAGE_CASES)
    ]
    rows += rows[2:4]
    assert_same_rows(
        collect_main_text(spark, rows),
        [
            (page_id, None, SINGLE_PAGE_CASES[page], len(SINGLE_PAGE_CASES[page]), 0)
            for page_id, _, page in rows
        ],
    )


@pytest.mark.usefixtures("any_size")
def test_template_removal_is_scoped_to_host(spark):
    slogan = "<div><p>The best news</p><p>since 1900</p></div>"
    story_ids = range(30)
    rows = [
        (n, f"https://WWW.big.example/{n}", f"{slogan}<p>story {n}</p>")
        for n in story_ids
    ]
    rows += [
        (100 + n, f"http://small.example/{n}", f"{slogan}<p>tale {n}</p>")
        for n in range(2)
    ]
    rows += [
        (200 + n, f"http://mirror.example/{n}", "<p>one page, many urls</p>")
        for n in story_ids
    ]
    assert {
        row.page_id: (row.text, row.template_blocks)
        for row in collect_main_text(spark, rows)
    } == {
        **{n: (f"story {n}", 2) for n in story_ids},
        **{100 + n: (f"The best news\nsince 1900\ntale {n}", 0) for n in range(2)},
        **{200 + n: ("one page, many urls", 0) for n in story_ids},
    }


def test_keeps_shared_quote_but_removes_line_common_to_all_articles(spark):
    def make_article_text(page_id: int) -> str:
        return f"story {page_id}" + "\na famous quote" * (page_id % 2)

    pages = [
        f"<article><p>{make_article_text(n)}\nFollow us</article>".replace("\n", "<p>")
        for n in range(20)
    ]
    rows = [(page_id, "http://a.example/", page) for page_id, page in enumerate(pages)]
    assert all(
        row.text == make_article_text(row.page_id)
        for row in collect_main_text(spark, rows)
    )


@pytest.mark.parametrize(
    "layout, size",
    [
        ("<p>story {}</p><div>About section {}</div>", 500),
        ("<main><p>story {}</p><div>About section {}</div></main>", 500),
        ("<article><p>story {}</p><p>About section {}</p></article>", 50_000),
    ],
)
def test_removes_per_section_templates_on_large_host(spark, layout, size):
    rows = [(n, "http://a.example/", layout.format(n, n % 5)) for n in range(size)]
    texts = {row.page_id: row.text for row in collect_main_text(spark, rows)}
    assert len(texts) == size and all(text == f"story {n}" for n, text in texts.items())


def test_keeps_common_quotes_and_list_items_on_large_host(spark):
    shared_text_layouts = [
        "<main><p>a quote<p>story {}</main>",
        "<ul><li>1 egg<li>story {}</ul>",
    ]
    layouts = [*shared_text_layouts, *["<p>story {}"] * 3]
    rows = [(n, "http://a.example/", layouts[n % 5].format(n)) for n in range(1000)]
    prefixes = ["a quote\n", "1 egg\n", "", "", ""]
    texts = {row.page_id: row.text for row in collect_main_text(spark, rows)}
    assert texts == {n: f"{prefixes[n % 5]}story {n}" for n in range(1000)}


@pytest.mark.usefixtures("any_size")
def test_removes_all_templates_when_host_exceeds_template_list_limit(spark):
    def make_page(page_id: int) -> str:
        return f"<p>story {page_id}" + "".join(
            f"<p>line {n} of {page_id % 5}" for n in range(250)
        )

    rows = [(n, "http://big.example/", make_page(n)) for n in range(500)]
    expected = [(n, f"story {n}", 250) for n in range(500)]
    rows += [
        rows[0],
        (None, *rows[1][1:]),
        (500, "http://big.example/", None),
        (501, None, "x"),
    ]
    expected += [expected[0], (None, "story 1", 250), (500, "", 0), (501, "x", 0)]
    rows += [(n, "http://small.example/", f"<p>Welcome<p>tale {n}") for n in range(3)]
    expected += [(n, f"tale {n}", 1) for n in range(3)]
    actual = [
        (row.page_id, row.text, row.template_blocks)
        for row in collect_main_text(spark, rows)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("template", ["", "<div>The best news</div>"])
def test_keeps_article_spanning_sibling_divs_when_template_detection_applies(
    spark, template
):
    layout = "<div><h1>T{0}</h1><p>the longer part {0}</div><div>the rest {0}</div><nav>{0}</nav>"
    rows = [(n, "http://a.example/", template + layout.format(n)) for n in range(3)]
    assert {row.page_id: row.text for row in collect_main_text(spark, rows)} == {
        n: f"T{n}\nthe longer part {n}\nthe rest {n}" for n in range(3)
    }


def test_empty_input(spark):
    assert collect_main_text(spark, []) == []


def test_job_extracts_article_from_every_sample_page(spark, sample):
    expected = {}
    for page in pq.read_table(f"{sample}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split(
            "</?(?:p|h1)>", re.sub("</?b>", "", article).replace("<br>", " ")
        )
        lines = [" ".join(html.unescape(block).split()) for block in blocks]
        expected[page["page_id"]] = "\n".join(filter(None, lines))
    assert (
        dict(main_text(spark, sample).select("page_id", "text").collect()) == expected
    )
