"""Tests for main text extraction from HTML pages. All pages are synthetic."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from consort.llm.extraction import (
    DEFAULT_WEIGHTS,
    extract_block_features,
    select_content_blocks,
    extract_main_text,
    fit_block_model,
)
from consort.llm.fitting import SampleBound
from consort.llm.html_blocks import Page
from consort.llm.queries import page_texts, read_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    prose,
    table,
    with_conflicting_columns,
)
from tests.llm.layouts import labelled_page

PAGES_SCHEMA = "page_id long, url string, html string"
TITLE = "The harbour reopens"
PARAGRAPHS = [prose(1, 1), "Short.", prose(2, 1), "A last word"]
PARTS = {
    "title": f"<h1>{TITLE}</h1>",
    "body": "".join(f"<p>{text}</p>" for text in PARAGRAPHS),
    "start": "".join(f"<p>{text}" for text in PARAGRAPHS[:2]),
    "rest": "".join(f"<p>{text}" for text in PARAGRAPHS[2:]),
    "divs": "".join(f"<div>{text}</div>" for text in PARAGRAPHS),
    "lines": "<br><br>".join(PARAGRAPHS),
    "menu": "<ul>" + "<li><a href=/x>Some other page</a>" * 4 + "</ul>",
    "other": f"<p>{prose(3, 1, 40)}</p>",
    "talk": "".join(
        f"<div class=k><b>reader {n}</b><p>{prose(n, 1, 60)}</div>" for n in range(5)
    ),
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{menu}</header><main><article><header>{title}</header>
        {body}<footer>{other}</footer></article><aside>{other}</aside></main><footer>{other}""",
    "named": """<div class="cookie-bar">{other}</div><div class="page has-sidebar"><div id=content>
        {title}<div class=entry-content>{body}</div><div id=comments>{talk}</div></div>
        <div class=sideBar_widget>{other}</div></div>""",
    "anonymous": """<div class=a>{menu}</div><div class=b>{other}</div><div class=c><div class=d>
        {title}{body}</div><div class=e>{other}{menu}</div></div><div class=f>{talk}</div>""",
    "interrupted": """<article>{title}{start}<div class=ad-slot>{other}</div><div>Advertisement
        </div><form>{other}<input></form>{rest}<div><h3>2 comments</h3>{other}</div></article>""",
    "split": """<div>{menu}</div><div>{title}<div class=x>{start}</div><div>{menu}</div>
        <div class=y>{rest}</div><div>{talk}</div></div><div>{other}</div>""",
    "table": "<table><tr><td>{menu}<td>{title}{lines}<td>{other}<tr><td>© Nobody</table>",
    "wrapped": "<form id=form1><nav>{menu}</nav><div>{title}{divs}</div><div>{other}</div></form>",
    "bare": "{menu}{title}{body}<div hidden>{other}</div><noscript>{other}</noscript>",
    "teasers": "<article>{title}{body}</article><div><article><h2>More</h2>{other}{other}{other}",
}

# Articles with content that resembles boilerplate. Each {} is filled with an article paragraph.
BOILERPLATE_LOOKALIKES = {
    "state in a class": '<article class="post comments-open"><h2>Title</h2>{}{}</article>',
    "subjects as ids": """<article><h1>Title</h1>{}<section id="social-impact"><h2>Effects</h2>{}
        </section><section id="binary-search"><h2>Binary search</h2>{}</section></article>""",
    "an id without a heading": '<article>{}<section id="social-impact">{}</section></article>',
    "steps": "<article>{}" + "<div class=step><h4>Next</h4>{}</div>" * 3 + "</article>",
    "lead lines": "<article>{}<ul>"
    + "<li><strong>Lead</strong>{}</li>" * 3
    + "</ul></article>",
    "responses": "<article>{}<h2>Responses</h2>{}{}<h2>Outlook</h2>{}</article>",
    "responses last": "<article><h2>Method</h2>{}<h2>Responses</h2>{}</article>",
    "code": '<article>{}<pre><code><span class="hljs-comment"># one</span></code></pre></article>',
    "a subject of notices": "<article>{}<section><p>Our privacy policy failed.</section></article>",
}


@pytest.fixture(scope="module")
def model(spark, small_tables):
    return fit_block_model(read_table(spark, small_tables, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_selects_only_article_blocks(model, layout):
    page = Page(
        f"<html><head><title>Site</title></head><body>{LAYOUTS[layout].format(**PARTS)}"
    )
    assert (
        select_content_blocks(page)
        == select_content_blocks(page, model)
        == [TITLE, *PARAGRAPHS]
    )


@pytest.mark.parametrize("case", BOILERPLATE_LOOKALIKES)
def test_keeps_article_blocks_that_resemble_boilerplate(model, case):
    article = BOILERPLATE_LOOKALIKES[case].format(
        *(f"<p>{prose(n, 1)}</p>" for n in range(9))
    )
    page = Page(
        "<header><h1>Site</h1>{menu}</header>{}<div>{other}</div>".format(
            article, **PARTS
        )
    )
    expected = [block.text for block in Page(article).blocks]
    assert select_content_blocks(page) == select_content_blocks(page, model) == expected


@pytest.mark.parametrize("byline", ["<b>reader 1</b>", "<p>Ann wrote on 3 May</p>"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_single_unmarked_comment(model, tag, byline):
    page = Page(
        "<{}>{title}{body}<div class=k>{}{other}</div>".format(tag, byline, **PARTS)
    )
    assert select_content_blocks(page, model) == [TITLE, *PARAGRAPHS]


def test_default_weights_match_fit_on_labelled_pages(spark):
    rows = [*map(labelled_page, range(2000)), ("unlabelled", None)]
    pages_df = table(spark, rows, "html string, main string")
    zero_prior = np.zeros_like(DEFAULT_WEIGHTS)
    weights = fit_block_model(
        pages_df, SampleBound(rows=2000), main_text="main", prior=zero_prior
    )
    assert weights == pytest.approx(DEFAULT_WEIGHTS, abs=0.2)


def test_model_fitted_on_markup_only_finds_sample_articles(spark, small_tables):
    pages_df = read_table(spark, small_tables, "pages")
    weights = fit_block_model(pages_df, prior=np.zeros_like(DEFAULT_WEIGHTS))
    for page in (Page(row.html) for row in pages_df.collect()):
        assert select_content_blocks(page, weights) == select_content_blocks(page) != []


def test_graph_cut_outperforms_classifier_alone_on_held_out_pages():
    cut_correct = classifier_correct = 0
    for source, main_text in map(labelled_page, range(5000, 5500)):
        page = Page(source)
        predictions = zip(
            page.blocks, extract_block_features(page) @ DEFAULT_WEIGHTS > 0
        )
        classifier_correct += (
            "\n".join(block.text for block, is_content in predictions if is_content)
            == main_text
        )
        cut_correct += "\n".join(select_content_blocks(page)) == main_text
    assert cut_correct >= 475 and cut_correct >= classifier_correct + 25


def test_ambiguous_block_is_classified_by_its_neighbours():
    link = "<p><a href=/x>The full report</a></p>"
    inline_page = Page(
        "<article>{title}{start}{link}{rest}</article>".format(link=link, **PARTS)
    )
    trailing_page = Page(
        "<article>{title}{body}<div>{link}</div></article>".format(link=link, **PARTS)
    )
    assert "The full report" in select_content_blocks(inline_page)
    assert "The full report" not in select_content_blocks(trailing_page)


def test_strips_markup_decodes_entities_and_collapses_whitespace():
    page = Page(
        "<article><p> A&amp;B &lt;i&gt;\n\t caf&eacute;&#33; <b>bo</b>ld<!-- <p>no --> <i>and</i>"
        "<script>s='</p>'</script> on<br>next<style>p{}</style><p>cut <a href='x"
    )
    assert select_content_blocks(page) == ["A&B <i> café! bold and on", "next", "cut"]


@settings(deadline=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <h1> <li> <td> <article> <nav> </b> <a href=x> <svg> <![ "
            "<![CDATA[ ]]> <!-- <? < > & &#1; &#xD800; x <h2>Comments</h2> <br/> "
            "<span hidden>".split() + [" ", "&#" + "9" * 5000]
        )
    )
)
def test_arbitrary_markup_yields_normalised_non_empty_blocks(fragments):
    blocks = select_content_blocks(Page("".join(fragments)))
    assert all(text.encode() and text == " ".join(text.split()) for text in blocks)


def test_extracts_article_text_from_sample_pages(spark, tables):
    def extract_article_text(source):
        parts = re.split(
            "<[^>]*>", re.search("<article>.*</article>", source, re.DOTALL)[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = read_table(spark, tables, "pages").collect()
    expected = {row.page_id: extract_article_text(row.html) for row in pages}
    assert {
        row.page_id: row.text for row in page_texts(spark, tables).collect()
    } == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    long_page = "<article>" + "<p>One more line 𝔘.</p>" * 20_000
    sources = [
        None,
        "",
        "<nav>Menu</nav>",
        "plain",
        "plain",
        "<div>" * 20_000 + "Deep",
        long_page,
    ]
    pages_df = table(spark, [(None, None, source) for source in sources], PAGES_SCHEMA)
    rows = extract_main_text(with_conflicting_columns(pages_df, "text")).collect()
    assert_conflicting_columns_preserved(rows)
    assert [row.text for row in rows[:6]] == ["", "", "", "plain", "plain", "Deep"]
    assert rows[6].n_chars == 17 * 20_000 - 1
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []
