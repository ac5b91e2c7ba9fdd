"""Tests for main text extraction, using synthetic HTML pages with known article content."""

import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chairside.llm.html_extraction import (
    composite_density,
    extract_main_text,
    main_text,
)
from chairside.llm.queries import page_texts
from tests.llm.corpus import (
    frame,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
ARTICLE_LINES = ["Title", generate_text(1, 60), "Short.", generate_text(2, 40)]
ARTICLE_HTML = f"<h1>{ARTICLE_LINES[0]}</h1>" + "".join(
    f"<p>{line}</p>" for line in ARTICLE_LINES[1:]
)
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
FILLER_HTML = "".join(f"<p>{generate_text(n, 70)}</p>" for n in range(10, 14))


def test_composite_density_matches_formula():
    log_base = math.log(200 / 180 * 20 + 0.25 * 200 + math.e)
    assert composite_density(200, 4, 20, 2, 0.25) == pytest.approx(
        50 * math.log(200 / 20 * 4 / 2, log_base)
    )
    assert (
        composite_density(50, 5, 50, 5, 0.25) == composite_density(0, 3, 0, 0, 0) == 0
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>All rights reserved. <a href=/>Terms</a></div>",
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>Sale ends today</table>",
        f"<div><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}{NAV_LINKS_HTML}</div><div><p>{generate_text(5, 30)}</p></div></div>",
        f"<header><h1>Site</h1></header><article>{ARTICLE_HTML}</article><section id=comments>{FILLER_HTML}</section>",
        f"<div class='cookieBanner'>{FILLER_HTML}</div><main>{ARTICLE_HTML}</main><aside>{FILLER_HTML}</aside>",
        f"<article>{ARTICLE_HTML}</article><div>{FILLER_HTML}</div>",
        f"<form><div class='with-sidebar'><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></div></form>",
        f"<article>{ARTICLE_HTML}<div class=ad>Buy</div><form>Mail</form><p hidden>x</p><footer>Tags</footer></article>",
        f"<article><header>{ARTICLE_HTML[:14]}</header><div>{ARTICLE_HTML[14:]}</div></article>",
    ],
    ids=range(9),
)
def test_extracts_article_without_boilerplate(page):
    assert main_text(
        f"<!DOCTYPE html><html><head><title>Site</title></head><body>{page}"
    ) == "\n".join(ARTICLE_LINES)


def test_extracts_split_content_by_density_alone():
    sections = [
        f"<div><p>{generate_text(n)}</p><p>{generate_text(n + 1)}</p></div>"
        for n in (1, 3)
    ]
    page = f"<div>{NAV_LINKS_HTML}</div><div>{sections[0]}{NAV_LINKS_HTML}</div><div>{NAV_LINKS_HTML}{sections[1]}</div><div>Imprint</div>"
    assert main_text(page) == "\n".join(generate_text(n) for n in range(1, 5))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;amp; &lt;b&gt; &#x41;&eacute;\n\t b < c</p>",
            "a &amp; <b> Aé b < c",
        ),
        (
            "<p>un<b>bro</b>ken <a href='x>y'>link</a><br>next<p><b>open<p>last",
            "unbroken link\nnext\nopen\nlast",
        ),
        (
            '<script>a = "</p>"</script><STYLE>p {}</STYLE><!-- <p>no --><div>a<div>b</div>c</div>',
            "a\nb\nc",
        ),
        ("<b><p>one</b> line</p></div></span>", "one line"),
        ("<nav>only a menu</nav>", ""),
        ("no markup", "no markup"),
    ],
)
def test_handles_markup_entities_and_whitespace(page, text):
    assert main_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            "< > </ / p div a li td article nav h1 href= \" ' !-- script &# 9 x".split()
            + [" "]
        )
    )
)
def test_malformed_html_yields_normalized_lines(fragments):
    text = main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_null_rows_and_pathological_pages(spark):
    pathological_pages = [
        "<div>" * 20_000 + "deep",
        "<a " * 100_000,
        "<!--" * 100_000,
        "&#" + "9" * 5_000,
        generate_text(1, 200_000),
    ]
    rows = [
        (None, None, None),
        (None, None, None),
        *[(n, "u", page) for n, page in enumerate(pathological_pages)],
    ]
    result_df = extract_main_text(
        with_conflicting_columns(frame(spark, rows, PAGES_SCHEMA), "text n_chars")
    )
    assert [
        n_chars for _, n_chars in collect_sorted_tuples(result_df, "page_id", "n_chars")
    ] == [0, 0, 4, 0, 0, 1, len(pathological_pages[-1])]
    assert extract_main_text(frame(spark, [], PAGES_SCHEMA)).collect() == []


def test_query_extracts_each_sample_article(spark, medium_data):
    expected = []
    for page in read_sample_rows(medium_data, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(page_texts(spark, medium_data)) == sorted(expected)
