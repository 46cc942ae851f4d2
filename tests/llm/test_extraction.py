import html
import itertools
import re

import numpy as np
import pytest

from ordergate.llm.extraction import (
    extract_main_text,
    fit_content_model,
    compute_marginals,
)
from ordergate.llm.html_tree import DomForest
from ordergate.llm.page_layouts import generate_synthetic_pages
from ordergate.sources.tables import read_table

# These pages and their text are synthetic test data.
FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower town stood in brown water."
SECOND_PARAGRAPH = "Engineers say that the old wall held, but that two of its pumps failed within an hour."
THIRD_PARAGRAPH = (
    "The council will meet on Friday to decide who pays for the repairs, and how soon."
)
OTHER_PARAGRAPH = "I have lived here for forty years and have never seen anything like it, not even in May."
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/us">About</a></ul>'
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
ARTICLE_TEXT = "\n\n".join(
    ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH]
)
PAGE_LAYOUTS = [
    f"<header><h1>Daily</h1>{MENU_HTML}</header><main><article><header><h1>Flood</h1></header>{BODY_HTML}"
    f'</article><section id="comments"><article><p>{OTHER_PARAGRAPH}</p></article></section></main>'
    f"<aside><p>{OTHER_PARAGRAPH}</p></aside><footer>© Daily</footer>",
    f'<div class="cookieBar">{OTHER_PARAGRAPH}<button>OK</button></div><div class="page has-sidebar">'
    f'<div class="post"><h1>Flood</h1><p>{FIRST_PARAGRAPH}<div class="ad-box">{OTHER_PARAGRAPH}</div><p>{SECOND_PARAGRAPH}'
    f"<p>{THIRD_PARAGRAPH}<form><p>Get our letter.</p><input></form></div>"
    f'<div id="sidebar">{OTHER_PARAGRAPH}</div></div>',
    f'<div class="x1">{MENU_HTML}</div><div class="x2"><div><h1>Flood</h1>{BODY_HTML}</div><div><h3>More</h3>'
    f'{MENU_HTML}</div></div><div class="x3">© Daily. All rights reserved.</div>',
    f"<table><tr><td>{MENU_HTML}<td><h1>Flood</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br><br>{THIRD_PARAGRAPH}</table>",
    f'<article><h1>Flood</h1>{BODY_HTML}</article><div class="comments">{f"<p>{OTHER_PARAGRAPH}</p>" * 900}</div>',
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(generate_synthetic_pages(spark))


def collect_extracted_texts(spark, model, html_pages):
    rows = [
        (page_id, None, page_html, "clash")
        for page_id, page_html in enumerate(html_pages)
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    result = sorted(extract_main_text(pages_df, model).collect())
    assert all(row.n_chars == len(row.text) for row in result)
    return [row.text for row in result]


def test_belief_propagation_marginals_match_brute_force():
    forest = DomForest.of(["<div><p>a</p><p>b</p></div>c", "d"])
    node_scores, edge_scores = np.random.default_rng(1).normal(
        0, 2, (2, len(forest.parents))
    )
    states = np.array(list(itertools.product([0, 1], repeat=len(node_scores))))
    edge_states = (
        states
        * states[:, forest.parents]
        * (forest.parents != np.arange(len(node_scores)))
    )
    weights = np.exp(states @ node_scores + edge_states @ edge_scores)
    node_marginals, edge_marginals = compute_marginals(forest, node_scores, edge_scores)
    assert np.allclose(node_marginals, weights @ states / weights.sum())
    assert np.allclose(edge_marginals, weights @ edge_states / weights.sum())


def test_strips_markup_and_decodes_html_entities():
    page = (
        '<title>t</title><script>a="</p>"</script><!-- <p>no -->'
        '<p title="a>b">1 &lt; 2&#33;<b>x</b>\n y<br>z<span hidden>no</span>'
        '<style>p{}</style><P>3 < 4 &amp;amp; <i style="display:none">no'
    )
    assert DomForest.of([page]).blocks == ["1 < 2!x y z", "3 < 4 &amp;"]


def test_extracts_article_from_unseen_layouts(spark, model):
    assert collect_extracted_texts(spark, model, PAGE_LAYOUTS) == [ARTICLE_TEXT] * len(
        PAGE_LAYOUTS
    )


def test_extracts_expected_blocks_from_held_out_pages(spark, model):
    pages = generate_synthetic_pages(spark, 300, seed=1).collect()
    actual = collect_extracted_texts(spark, model, [page.html for page in pages])
    pairs = [
        (set(text.split("\n\n")), set(page.text.split("\n\n")))
        for text, page in zip(actual, pages)
    ]
    assert sum(len(a & b) for a, b in pairs) / sum(len(a | b) for a, b in pairs) > 0.95


def test_extracts_article_from_every_sample_page(spark, model, shop_dir):
    pages_df = read_table(spark, shop_dir, "pages")
    for row in extract_main_text(pages_df, model).join(pages_df, "page_id").collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        text_blocks = (
            " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
            for block in blocks
        )
        assert row.text == "\n\n".join(filter(None, text_blocks))


def test_handles_edge_cases_and_empty_input(spark, model):
    nested_page = "<div>" * 3000 + f"<article><h1>Flood</h1>{BODY_HTML}"
    long_page = f"<article><h1>Flood</h1>{BODY_HTML * 5000}"
    actual = collect_extracted_texts(
        spark, model, [None, "", "<", '<a href="' * 9000, nested_page, long_page]
    )
    assert actual[:2] + actual[3:5] == ["", "", "", ARTICLE_TEXT]
    assert actual[5].count(SECOND_PARAGRAPH) == 5000
    assert collect_extracted_texts(spark, model, []) == []
    with pytest.raises(ValueError, match="no labelled page"):
        fit_content_model(generate_synthetic_pages(spark, 0))
