"""Test main-text extraction on pages unseen in training. The hand-written pages are synthetic."""

from __future__ import annotations

import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import to_multiset, get_data_dir, collect_row_counts, read_table_rows
from touchline.llm import queries
from touchline.llm.dom import Dom
from touchline.llm.dom_features import DomForest
from touchline.llm.main_text import (
    generate_synthetic_pages,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from touchline.llm.tables import read_corpus_table

PAGES_SCHEMA = "page_id bigint, url string, html string"
TITLE, A, B, C, NOISE, REMARK = (
    generate_text(n, size) for n, size in enumerate([6, 90, 2, 50, 25, 70])
)
MENU = "<ul>" + "<li><a href='/x'>Section</a>" * 5 + "</ul>"
BODY = f"<h1>{TITLE}</h1><p>{A}<p>{B}</p><p>{C}</p>"
COMMENT = f"<article class='comment'><b>Name</b><div class='content'><p>{REMARK}</div></article>"
LAYOUTS = {
    "bare": BODY,
    "semantic": f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{BODY}</article>"
    f"<aside><p>{REMARK}</p></aside></main><footer><p>{NOISE}</p></footer>",
    "named": f"<div id=cookie-notice><p>{NOISE}</p><button>OK</button></div><div class='topMenu'>"
    f"{MENU}</div><div id='page'><div class='entry-content'>{BODY}</div><div class='sidebar'>"
    f"<h3>About</h3><p>{REMARK}</p></div></div><div class='site-footer'>{NOISE}</div>",
    "unnamed": f"<div class='c1'>{MENU}</div><div class='c2'>{BODY}</div><div>{NOISE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td><a href='/'>{NOISE}</a></table>",
    "comments": f"<article>{BODY}</article><section id='comments'><h2>Comments</h2>"
    + COMMENT * 9,
    "inserts": f"<article><h1>{TITLE}</h1><p>{A}</p><div class='ad'>{NOISE}</div><ul><li>{B}</ul>"
    f"<form><p>{NOISE}</p><input></form><blockquote>{C}</blockquote><div class='comments'>"
    f"<p>{REMARK}</p></div><footer>{NOISE}</footer></article>",
    "breaks": f"<div>{MENU}</div><div><h1>{TITLE}</h1>{A}<br><br>{B}<br><br>{C}</div>",
    "odd frame": f"<form><div class='has-sidebar'><nav>{MENU}</nav><article>{BODY}</article>",
    "unnamed boxes": f"<div>{MENU}</div><div><h1>{TITLE}</h1><div>{A}</div><div>{B}</div>"
    f"<div>{C}</div></div><div>{NOISE}</div>",
    "instalments": f"<nav>{MENU}</nav><div class='story'><h1>{TITLE}</h1><p>{A}</p></div>"
    f"<div class='advert'><p>{NOISE}</p></div><div class='story'><p>{B}</p><p>{C}</p></div>"
    f"<footer>{NOISE}</footer>",
    "compound names": f"<article class=research>{BODY}<div class=cookiebar><p>{NOISE}</p></div>"
    f"<div class=usercomments><p>{REMARK}</p></div></article>",
}
FRAGMENTS = (
    "<p>|</p>|<div>|</div>|<li>|<td>|<tr>|<a href>|<svg>|<p hidden>|x|<|<!--|&#".split(
        "|"
    )
)


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_extractor(
        generate_synthetic_pages(read_corpus_table(spark, small_dir, "pages"))
    )


def article(page: str) -> str:
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n\n".join(filter(None, texts))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p> a\n<B>b</B>c<br>d &amp;lt; &#233;&euro; </p>e<hr>f",
            ["a bc d &lt; é€", "e", "f"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        ("<p title='1 > 0'>1 < 2", ["1 < 2"]),
        ("<p hidden>x<p>a<span style='display: none'>y</span>b", ["ab"]),
        ("<div><select><option>x</div><svg/>a<![if x]>b<a href='", ["ab"]),
        ("a<br>b<br> <br><br>c<br>", ["a b", "c"]),
        ("<p>a<!-- never closed <p>b", ["a"]),
    ],
)
def test_text_blocks_match_browser_rendering(page, blocks):
    assert list(filter(None, Dom(page).texts)) == blocks


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=9).map("".join), st.integers(0, 1000)
)
def test_choose_returns_highest_scoring_consistent_selection(page, seed):
    forest = DomForest([Dom(page)])
    log_odds = np.random.default_rng(seed).normal(size=len(forest.features()))

    def is_consistent(mask: np.ndarray) -> bool:
        return (mask == (forest.subtree_sums(mask & forest.is_text) > 0)).all()

    candidate_masks = map(
        np.array, itertools.product([False, True], repeat=len(log_odds))
    )
    best_mask = max(
        filter(is_consistent, candidate_masks), key=lambda mask: log_odds @ mask
    )
    assert forest.choose(log_odds).tolist() == best_mask.tolist()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(model, layout):
    assert predict_main_texts([LAYOUTS[layout].encode()], model)[0].split("\n\n") == [
        TITLE,
        A,
        B,
        C,
    ]


def test_extracts_article_from_unseen_pages(model):
    pages = [row["html"] for row in read_table_rows(get_data_dir("sf0.1"), "pages")]
    assert predict_main_texts([page.encode() for page in pages], model) == list(
        map(article, pages)
    )


def test_returns_text_for_every_edge_case_page(spark, model):
    long_text = generate_text(9, 200_000)
    cases = [
        (1, None, None, ""),
        (None, "u", "", ""),
        (2, "u", f"<nav>{MENU}</nav><footer>{NOISE}</footer>", ""),
        *[(3, "u", f"<article><p>{long_text}", long_text)] * 2,
        (4, "u", "<article>" + "<div>" * 3000 + A, A),
        (5, "u", "<article>" + f"<p>{C}" * 3000, "\n\n".join([C] * 3000)),
        (6, "u", A, A),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA)
    )
    actual_df = extract_main_text(pages_df.withColumnRenamed("row", "text"), model)
    assert collect_row_counts(actual_df) == to_multiset(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_empty_input_fits_model_and_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], PAGES_SCHEMA)
    assert (
        extract_main_text(
            empty_df, fit_extractor(generate_synthetic_pages(empty_df))
        ).collect()
        == []
    )


def test_query_returns_article_text_for_each_page(spark, small_dir):
    texts = [
        (r["page_id"], r["url"], article(r["html"]))
        for r in read_table_rows(small_dir, "pages")
    ]
    expected = to_multiset((*row, len(row[2])) for row in texts)
    assert collect_row_counts(queries.page_texts(spark, small_dir)) == expected
