"""Tests for main text extraction. All HTML pages here are synthetic."""

import html
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    row_counts,
    create_dataframe,
    extra_columns_preserved,
    random_text,
)
from vendaval.llm import extraction, markup, queries
from vendaval.llm.extraction import TokenWeights, main_text

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "html": pa.string(), "text": pa.string()}
)
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">section {n}</a></li>' for n in range(8))
    + "</ul>"
)
STORY = random_text(1, 60)
CHATTER = random_text(2, 300)


@given(st.lists(st.integers(-5, 5)))
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    max_sum = max(sum(scores[start:stop]) for start in bounds for stop in bounds)
    assert sum(scores[extraction.find_max_subarray(scores)]) == max_sum


@pytest.mark.parametrize(
    "page, text",
    [
        ("no markup &amp; 1 < 2", "no markup & 1 < 2"),
        (
            "<p>un<b>bro</b>ken<br>a\n\t b&nbsp;&#233;&#x1F600;&lt;p&gt;<p>next",
            "unbroken a b é😀<p> next",
        ),
        (
            '<P title="a > b">one<!-- <p>no --> two<SCRIPT>x="</p>no"</script> three<a href="',
            "one two three",
        ),
        ("<title>no</title><style>p{}</style><p>yes</p><script>never closed", "yes"),
        (f"<nav>{MENU_HTML}</nav><footer>{CHATTER}</footer>", ""),
        (
            "<form>Search<main><article class='tag-social'>Story</article></main></form>",
            "Story",
        ),
        (
            f"<header><h1>Site</h1>{MENU_HTML}</header><div class='cookie-notice'>{CHATTER}</div>"
            f"<article><header><h1>Title</h1></header><p>{STORY}<div class=ad><p>{CHATTER}</div>"
            "<ul><li>one<li>two</ul><table><tr><td>a<td>b</table><form>Join <input></form><p>End"
            f"<section id=comments><article><p>{CHATTER}</article></section></article>"
            f"<aside><p>{CHATTER}</aside><div><p>{CHATTER}</div>",
            f"Title {STORY} one two a b End",
        ),
        (
            f"<div>{MENU_HTML}</div><div class='has-sidebar'><h1>Title</h1><p>{STORY}</p>"
            f"<p>See <a href=x>this</a>.</p></div><div>{MENU_HTML}</div><div>All rights reserved</div>",
            f"Title {STORY} See this.",
        ),
    ],
    ids=[
        "plain",
        "inline",
        "hidden",
        "unclosed",
        "no article",
        "wrapped",
        "marked",
        "unmarked",
    ],
)
def test_main_text(page, text):
    assert main_text(page, TokenWeights()) == text


def test_weights_fitted_on_labelled_pages_generalize_to_unlabelled_pages(spark):
    verse = "".join(f"<verse>line {n}</verse>" for n in range(9))
    labelled = [
        (n, f"<p>{random_text(n, 25)}</p>{MENU_HTML}<main>{verse}</main>", None)
        for n in range(30)
    ]
    weights = extraction.fit_token_weights(
        create_dataframe(spark, PAGES_SCHEMA, labelled), max_pages=20
    )
    page = f"<p>{random_text(99, 25)}</p>{MENU_HTML}{verse}"
    assert weights.counts["<verse>"] == (20 * 18, 20 * 18)
    assert main_text(page, TokenWeights()) == random_text(99, 25)
    assert main_text(page, weights) == " ".join(f"line {n}" for n in range(9))
    for token in markup.tokenize(labelled[0][1]):
        assert all(
            (weights.score(token, marked) < 0) == bool(token.tag)
            for marked in (True, False)
        )


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_edge_cases_long_pages_and_empty_input(spark, copies):
    long_page = "<article>" + "<div>" * 5_000 + f"<p>{STORY}" * 2_000
    pages = [
        (None, None, ""),
        (1, "", ""),
        (2, "<", "<"),
        (3, long_page, " ".join([STORY] * 2_000)),
    ]
    pages *= copies
    df = create_dataframe(
        spark, PAGES_SCHEMA, [(page_id, page, "replaced") for page_id, page, _ in pages]
    )
    result = extraction.extract_main_text(
        df, extraction.fit_token_weights(df)
    ).collect()
    assert row_counts(
        (row.page_id, row.html, row.text) for row in result
    ) == row_counts(pages)
    assert extra_columns_preserved(result)


def test_query_extracts_article_text_from_each_page(spark, sample_tables):
    expected = []
    for page in pq.read_table(sample_tables / "sf0.01/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    actual = queries.extract_page_text(spark, str(sample_tables / "sf0.01")).collect()
    assert row_counts(actual) == row_counts(expected)
