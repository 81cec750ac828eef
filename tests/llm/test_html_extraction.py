"""Tests for main-text extraction. All pages, including the malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairwell.llm import jobs
from pairwell.llm.html_blocks import Page
from pairwell.llm.html_extraction import extract_main_text, find_consensus_paths
from tests.llm.support import collect_by_id, generate_prose

PAGE_SCHEMA = "page_id long, url string, html string"
BODY_TEXT = generate_prose(1, 60)
HTML_FRAGMENTS = '< > / = " x <p> </p> <div> </div> <h1> <header> <li> <a <svg> <!-- <script> &#'.split()


def main_text(source: str) -> str:
    page = Page(source, {})
    return page.text_of([page.best_container()])


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("plain  text &amp;lt; 1 < 2 &#x1F600;&nbsp;x", "plain text &lt; 1 < 2 😀 x"),
        (
            "<article><H1>T</H1><p>a<b>b<br>c<p>d</i></div><ul><li>e<li>f</ul>g",
            "T\nab c\nd\ne\nf\ng",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c</p> --><p title="a>b">x',
            "x",
        ),
        ("<table><tr><td class=menu>m<td><p>one<p>two</table>", "one\ntwo"),
        ("<nav>only</nav><footer>furniture</footer>", ""),
        (
            "<article><p>a <span class=ad>b <span>c</span></span>d <button>e</button><a href=x>f</a></p>",
            "a d f",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1><p>By X</p></header><p>a</p></article>",
            "T\na",
        ),
        (
            "<form><div class='with-sidebar'><main><p>a</p><form>b</form><div hidden>c</div></main></div></form>",
            "a",
        ),
        (
            f"<div class=post><h1>T</h1><div class=post-body><p>{BODY_TEXT}</p></div></div><div>end</div>",
            f"T\n{BODY_TEXT}",
        ),
        (
            f"<div class='page sidebar-left'><h1>T</h1><p>{BODY_TEXT}</p><div class=sidebar>s</div></div>",
            f"T\n{BODY_TEXT}",
        ),
        (
            f"<div><div class=x><h1>T</h1><p>{BODY_TEXT}</p></div><div class=y><p>{BODY_TEXT}<p>{BODY_TEXT}</div></div>",
            f"T\n{BODY_TEXT}",
        ),
        (
            f"<div><div><h1>T</h1></div><div class=text><p>{BODY_TEXT}</p></div></div><div>{BODY_TEXT[:99]}</div>",
            f"T\n{BODY_TEXT}",
        ),
        ("<div>one<br>line<br> <br/>next</div>", "one line\nnext"),
        (
            f"<article><section><p>{BODY_TEXT}</section><section><p>b</section></article>",
            f"{BODY_TEXT}\nb",
        ),
        (
            f"<article><p>a</p><ul><li><a href=1>x</a><li><a href=2>y</a></ul><div id=userComments>{BODY_TEXT}</div>",
            "a",
        ),
        (
            f"<div class=entry><p>a</p></div><div class=comment-list><article><p>{BODY_TEXT}</p></article></div>",
            "a",
        ),
    ],
)
def test_extracts_main_text_from_single_page(source, expected):
    assert main_text(source) == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_non_empty_trimmed_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in main_text("".join(fragments)).splitlines()
    )


@pytest.mark.parametrize(
    "unit", ["<div>x", "<a b='", "<p>x</span>", "<", "<!--", "<script>"]
)
def test_parses_large_malformed_pages_in_linear_time(unit):
    assert len(main_text(unit * 50_000)) <= 100_000


def build_site_page(page_number: int, article: str, replies: str) -> str:
    return f'<div class="w"><div class="k{page_number} c"><p>{article}</p></div><div class="z"><p>{replies}</p></div></div>'


@pytest.mark.parametrize("broadcast", [True, False])
def test_host_consensus_selects_article_over_longer_replies(frame, request, broadcast):
    if not broadcast:
        request.getfixturevalue("without_broadcasts")
    rows = [
        (
            i,
            f"https://Site.test:80/{i}",
            build_site_page(i, generate_prose(i, 80), "ok"),
        )
        for i in range(4)
    ]
    rows += [
        (4, "http://site.test/4", build_site_page(4, "Short.", BODY_TEXT)),
        (5, "//site.test", build_site_page(5, "", BODY_TEXT)),
    ]
    rows += [
        (6, "http://other.test/", build_site_page(6, "Short.", BODY_TEXT)),
        (7, "http://site.test/", "<main>Else</main>"),
    ]
    pages = frame(rows, PAGE_SCHEMA)
    assert find_consensus_paths(pages).collect() == [("site.test", ["div.w>div.c.k"])]
    actual = {
        row.page_id: (row.text, row.by_consensus)
        for row in extract_main_text(pages).collect()
    }
    outliers = {
        4: ("Short.", True),
        5: ("", True),
        6: (BODY_TEXT, False),
        7: ("Else", False),
    }
    assert actual == {i: (generate_prose(i, 80), True) for i in range(4)} | outliers


@pytest.mark.parametrize("broadcast", [True, False])
def test_finds_consensus_path_for_each_host_template(frame, request, broadcast):
    if not broadcast:
        request.getfixturevalue("without_broadcasts")
    templates = [f"t{first}{second}" for first in "abcde" for second in "abcdefgh"]
    contents = [
        (generate_prose(2, 80), "ok"),
        (generate_prose(2, 80), "ok"),
        ("Short.", BODY_TEXT),
    ]
    sources = [
        build_site_page(0, *content).replace('"w"', name)
        for name in templates
        for content in contents
    ]
    pages = frame(
        [(i, "http://site.test/", source) for i, source in enumerate(sources)],
        PAGE_SCHEMA,
    )
    paths = [f"div.{name}>div.c.k" for name in templates]
    actual = (
        extract_main_text(pages)
        .orderBy("page_id")
        .select("text", "path", "by_consensus")
        .collect()
    )
    assert actual == [
        (article, path, True) for path in paths for article, _ in contents
    ]
    assert find_consensus_paths(pages).collect() == [("site.test", paths)]


def test_uses_most_voted_consensus_path_when_several_match(frame):
    sources = [f"<div class={name}><p>{BODY_TEXT}</p></div>" for name in "xxyyyy"]
    sources.append(
        f"<div class=x><p>{BODY_TEXT}</p></div><div class=y><p>Short.</p></div>"
    )
    pages = frame(
        [(i, "http://site.test/", source) for i, source in enumerate(sources)],
        PAGE_SCHEMA,
    )
    assert collect_by_id(extract_main_text(pages), "text", "page_id") == dict(
        enumerate([BODY_TEXT] * 6 + ["Short."])
    )


def test_handles_edge_case_rows(frame):
    rows = [
        (None, None, None),
        (1, "no url", ""),
        (2, None, "<p>a"),
        *[(3, "http://a.test", "<p>b" * 20_000)] * 2,
    ]
    result = extract_main_text(
        frame(
            [(*row, 1, 2, 3) for row in rows],
            f"{PAGE_SCHEMA}, text int, host int, paths int",
        )
    )
    assert result.columns == [
        "page_id",
        "url",
        "html",
        "text",
        "host",
        "paths",
        "path",
        "by_consensus",
    ]
    assert sorted(row.text for row in result.collect()) == [
        "",
        "",
        "a",
        *["\n".join("b" * 20_000)] * 2,
    ]
    assert extract_main_text(frame([], PAGE_SCHEMA)).collect() == []


def test_job_extracts_text_blocks_of_each_article(spark, data_dir):
    sources = collect_by_id(
        jobs.read_corpus_table(spark, data_dir, "pages"), "html", "page_id"
    )
    rows = jobs.extract_pages(spark, data_dir).collect()
    assert len(rows) == len(sources)
    for row in rows:
        blocks = re.split(
            "<[^>]*>",
            re.search("<article>(.*)</article>", sources[row.page_id], re.DOTALL)[1],
        )
        assert row.text == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert row.n_chars == len(row.text)
