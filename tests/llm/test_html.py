"""Tests for HTML main-text extraction. The pages, comments and adverts here are synthetic."""

from __future__ import annotations

import html
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import prose, read_table_rows, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.html_blocks import split_blocks
from tillhouse.llm.html_extraction import (
    BlockLabeller,
    extract_main_text,
    fit_block_labeller,
)
from tillhouse.llm.lstm import BiLstm

ARTICLE = [prose(Random(n), 60) for n in range(3)]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in ARTICLE)
NAV_LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ["Home", "News", "Sport", "About"]
)
COMMENT_TEXT = prose(Random(9), 40)

LAYOUTS = {
    "landmarks": f"""<header><h1>The Site</h1><nav><ul>{NAV_LINKS}</ul></nav></header>
        <div class="cookie-notice"><p>We use cookies.</p><button>Accept</button></div>
        <main><article><header><h1>Title</h1></header>{PARAGRAPHS}<div class=ad>{COMMENT_TEXT}</div>
        </article><section id="comments"><h2>Comments</h2><article><p>{COMMENT_TEXT}</article></section>
        </main><aside><p>{COMMENT_TEXT}</aside><form><label>Mail</label><input></form>
        <footer>{COMMENT_TEXT}</footer>""",
    "classes": f"""<body class="has-sidebar"><div id="topMenu"><ul>{NAV_LINKS}</ul></div>
        <div class="wrapper"><div class="post-body"><h1>Title</h1>{PARAGRAPHS}</div>
        <div class="sidebar"><p>{COMMENT_TEXT}</div><div class="comment-list"><p>{COMMENT_TEXT}</div></div>
        <div class="site_footer">{COMMENT_TEXT}</div>""",
    "nameless": f"""<div><ul>{NAV_LINKS}</ul></div><div class="x7"><h1>Title</h1>{PARAGRAPHS}</div>
        <div><a href="/terms">Terms</a> <a href="/privacy">Privacy</a></div>""",
    "nameless prose": f"""<div>This site keeps a note of your visit.</div><ul>{NAV_LINKS}</ul>
        <div><h1>Title</h1>{PARAGRAPHS}</div>
        <div><div><a href="/ann">Ann</a><p>Well put, and thank you for writing it.</div></div>
        <div>&copy; The Site. All rights reserved.</div>""",
    "table in a form": f"""<form><table><tr><td><ul>{NAV_LINKS}</ul><td><h1>Title</h1>{PARAGRAPHS}
        <tr><td colspan=2>&copy; The Site</table></form>""",
    "within the article": f"""<article><h1>Title</h1><aside>{COMMENT_TEXT}</aside>{PARAGRAPHS}
        <div class="comments"><p>{COMMENT_TEXT}</div><footer>Filed under news</footer></article>""",
    "bare": f"<h1>Title</h1>{PARAGRAPHS}",
}


def extract_block_texts(page: str) -> list[str]:
    return [block.text for block in split_blocks(page)]


@pytest.fixture(scope="module")
def labeller(spark, small_data) -> BlockLabeller:
    return fit_block_labeller(spark.read.parquet(f"{small_data}/pages.parquet"))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a <b>b</b>c<br>d<p> e\n\t f&nbsp;</p>g", ["a bc d", "e f", "g"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy 1 < 2", ["<p> &amp; é😀 © 1 < 2"]),
        ('<script>s = "</p><p>"</SCRIPT >a<style>p{}</style><!-- <p>b -->c', ["ac"]),
        ("<head><title>t</title><body><a title='>' href=x>a</a>", ["a"]),
        (
            '<p hidden>a<p style="display: none">b<p>c<select><option>d</select><svg/>e',
            ["ce"],
        ),
        ("</div>a</span>b<div class='never ends>c", ["ab"]),
    ],
)
def test_splits_visible_text_into_blocks(page, expected):
    assert extract_block_texts(page) == expected


def test_paths_respect_implied_end_tags():
    page = "<nav class=mainMenu><li><a>one<li>two <a>for</a></nav><p><b>three<p>four"
    assert [
        (sorted(block.path), round(block.link_share, 2)) for block in split_blocks(page)
    ] == [
        ([".main", ".menu", "a", "li", "nav"], 1.0),
        ([".main", ".menu", "li", "nav"], 0.43),
        (["b", "p"], 0.0),
        (["p"], 0.0),
    ]


def test_misnested_inline_end_tag_does_not_close_article():
    blocks = split_blocks(
        "<i><article><p>one</i><p>two</article><a><p>three</a><p>four"
    )
    assert ["article" in block.path for block in blocks] == [True, True, False, False]
    assert [block.link_share for block in blocks] == [0, 0, 1, 0]


def test_path_length_is_bounded_for_deeply_nested_markup():
    (block,) = split_blocks("".join(f"<x{n}>" for n in range(50_000)) + "<nav>deep")
    assert "nav" in block.path and len(block.path) < 300


@given(
    st.lists(
        st.sampled_from([*"<>/=\"'&! -x", "p", "li", "a", "td", "script", "<div>"])
    )
)
def test_parses_arbitrary_markup(fragments):
    assert all(
        text and text == " ".join(text.split())
        for text in extract_block_texts("".join(fragments))
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "<a ", "<!--", "</b>", "<p x='", "<", "&#1", "9"]
)
def test_parses_long_malformed_markup_in_linear_time(piece):
    assert extract_block_texts("start &#" + piece * 100_000)[0].startswith("start")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        k: v.astype(float) * 3 for k, v in BiLstm.untrained(5, 3, rng).weights.items()
    }
    network = BiLstm(weights)
    lengths = np.array([2, 0, 5, 1])
    features = rng.normal(size=(8, 5)) * 5
    labels = np.array([1, 0, 0, np.nan, 1, 1, 0, 1])

    def compute_loss() -> float:
        logits = network.log_odds(network.embed(features), lengths)
        return np.nansum(np.logaddexp(0, logits) - labels * logits) / len(labels)

    for name, gradient in network.gradients(features, lengths, labels).items():
        loss_before = compute_loss()
        delta = 1e-7 * rng.normal(size=gradient.shape)
        weights[name] += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_block_score_uses_bidirectional_context_from_same_page_only():
    rng = np.random.default_rng(2)
    network = BiLstm.untrained(4, 4, rng)
    lengths = np.array([5, 3])
    embeddings = rng.normal(size=(8, 4))
    for block_index, affects_score in [(0, True), (4, True), (5, False)]:
        perturbed = embeddings + (np.arange(8) == block_index)[:, None]
        delta = (
            network.log_odds(perturbed, lengths)[2]
            - network.log_odds(embeddings, lengths)[2]
        )
        assert (delta != 0) == affects_score


@pytest.mark.parametrize("layout", LAYOUTS)
def test_labeller_generalises_to_unseen_layouts(labeller, layout):
    (main_blocks,) = labeller.main_blocks([split_blocks(LAYOUTS[layout])])
    assert [block.text for block in main_blocks] == ["Title", *ARTICLE]


def test_handles_null_empty_duplicate_and_very_long_pages(scattered, labeller):
    long_page = f"<nav>{NAV_LINKS}</nav><article>{PARAGRAPHS * 3000}</article><footer>{COMMENT_TEXT}</footer>"
    rows = [
        *[(1, None, None)] * 2,
        (2, "u", ""),
        (3, "u", f"<nav>{NAV_LINKS}"),
        (4, "u", long_page),
    ]
    pages_df = scattered.createDataFrame(rows, "page_id long, url string, html string")
    actual = (
        extract_main_text(with_conflicting_columns(pages_df), labeller)
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in actual] == ["", "", "", "", " ".join(ARTICLE * 3000)]


def test_query_extracts_article_text_from_every_page(spark, large_data):
    expected = []
    for page in read_table_rows(large_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.page_main_text(spark, large_data).collect()) == sorted(
        expected
    )
