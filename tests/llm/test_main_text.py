"""Tests for main-text extraction on synthetic HTML pages with various layouts."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from clubmart.llm import queries
from clubmart.llm.main_text import extract_main_text, main_text
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import assert_rows, make_df

ONE, TWO, NOISE = (" ".join(generate_text(40, seed).split()) for seed in range(3))
LINKS = "<ul>" + 5 * '<li><a href="/">Some other story</a>' + "</ul>"
STORY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>End.</p>"

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{STORY}</article>"
        f"<section><article><p>{NOISE * 5}</article></section></main><aside>{NOISE}</aside>"
        f"<footer>{NOISE}</footer>"
    ),
    "named containers": (
        f'<div class="cookieBanner">{NOISE}</div><div class="page has-sidebar"><div>{STORY}</div>'
        f'</div><div id="comments"><p>Nice.</p></div>'
    ),
    "unnamed containers": (
        f"<div>{LINKS}</div><div>{NOISE}</div><div>{STORY}</div><div><p>{NOISE}</p>{LINKS}</div>"
        f'<div>{4 * f"<div class=c><p>{NOISE}</p></div>"}</div><div>{NOISE}</div>'
    ),
    "inserts": (
        f"<article><header><h1>Title</h1></header><div><p>{ONE}</p><div class=ad>{NOISE}</div>"
        f"<script>let a = '</p><p>x'</script><p hidden>{NOISE}</p><form><p>{NOISE}</form>"
        f"<p>{TWO}<!-- <p>x --></p>{LINKS}<p>End.</div><footer>Tags</footer></article>"
    ),
    "paragraphs as containers": (
        f"<div>{LINKS}</div><div class=top><h1>Title</h1></div>"
        f"<div><div>{ONE}</div><div>{TWO}</div><div>End.</div></div><div>{NOISE}</div>"
    ),
    "a form around everything": f"<title>Site</title><form><div>{STORY}</div><div>Bye</div></form>",
    "bare": f"<body>{LINKS}<h1>Title</h1>\n{ONE}<br><br>{TWO}<p>End.{LINKS}",
    "table": f"<table><tr><td>{LINKS}{NOISE}<td>{STORY}<td>{NOISE}</table>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == ["Title", ONE, TWO, "End."]


def test_handles_block_elements_entities_and_whitespace():
    page = (
        "<article><h2> A &amp;amp;\n\t B&nbsp;&#233;&#x1F600;</h2><p>un<b>broken</b> "
        '<a href="x" title="a > b">link</a> &lt;p&gt;<ul><li>one<li>two</ul><blockquote>said'
        "</blockquote><table><tr><td>x<td>y</table></article>"
    )
    assert main_text(page) == "A &amp; B é😀\nunbroken link <p>\none\ntwo\nsaid\nx\ny"


def test_detects_content_boundaries_without_semantic_tags():
    page = f"<div>Welcome</div><div><p>{ONE}<p>Yes.<p>{TWO}</div><div>Goodbye</div>"
    assert main_text(page) == f"{ONE}\nYes.\n{TWO}"


TAGS = "<p> </p> <div> </div> <article> <h1> <li> <td> </td> <tr> <nav> <!-- <![ < & </ <br/> </a>"


@given(
    st.lists(st.sampled_from([*TAGS.split(), "<a href=x>", "word ", ONE]), max_size=30)
)
@hypothesis_settings(deadline=None, max_examples=500)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_edge_case_rows_and_clashing_columns(spark):
    deeply_nested_html = 20_000 * "<div>" + 5_000 * f"<p><b>{ONE}"
    rows = [
        (None, None),
        (1, ""),
        (2, f"<nav>{LINKS}</nav>"),
        *2 * [(3, "é😀")],
        (4, deeply_nested_html),
    ]
    pages_df = make_df(spark, "page_id long, html string", rows).selectExpr(
        "*", "1 AS text"
    )
    expected = [
        (None, ""),
        (1, ""),
        (2, ""),
        *2 * [(3, "é😀")],
        (4, "\n".join(5_000 * [ONE])),
    ]
    result_df = extract_main_text(with_clashing_columns(pages_df)).select(
        "page_id", "text", "n_chars", "key"
    )
    assert_rows(
        result_df, [(page_id, text, len(text), "mine") for page_id, text in expected]
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_page_texts_query_extracts_articles(spark, data_dir):
    expected = []
    for page in spark.read.parquet(f"{data_dir}/pages.parquet").collect():
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>.*</article>", page.html)[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(queries.page_texts(spark, data_dir), expected)
