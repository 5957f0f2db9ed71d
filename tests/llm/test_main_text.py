"""Tests for main text extraction. The hand-written pages are synthetic, with layouts unseen in training."""

import html
import re
from itertools import compress, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbcast.llm.block_features import extract_block_features
from curbcast.llm.chain_model import ChainModel, compute_pair_marginals
from curbcast.llm.html_blocks import Page
from curbcast.llm.jobs import read_corpus
from curbcast.llm.main_text import extract_main_text, label_pages, train_extractor
from curbcast.llm.page_layouts import SyntheticPage
from curbcast.sources.local import create_local_df
from tests.llm.corpus import generate_words, with_conflicting_columns

LONG_PARAGRAPHS = [" ".join(generate_words(seed, 45)) + "." for seed in range(8)]
LINKS = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/c>Contact</a></ul>"

PAGES = {
    "news": (
        f"<body class='has-sidebar'><div id=cookie-banner><p>{LONG_PARAGRAPHS[0]}</p><button>OK</button></div>"
        f"<header><h1>The Daily</h1><nav>{LINKS}</nav></header><main><article><h1>Headline</h1>"
        f"<p>{LONG_PARAGRAPHS[1]}<div class='ad-slot'>Buy now</div><p>Short.<h2>More</h2>"
        "<ul><li>One<li>Two</ul>"
        f"<p>{LONG_PARAGRAPHS[2]}</article><section id=comments><h3>2 comments</h3><article><p>{LONG_PARAGRAPHS[3]}</p>"
        f"</article></section></main><aside><p>{LONG_PARAGRAPHS[4]}</aside><footer>&copy; The Daily</footer>",
        [
            "Headline",
            LONG_PARAGRAPHS[1],
            "Short.",
            "More",
            "One",
            "Two",
            LONG_PARAGRAPHS[2],
        ],
    ),
    "named divisions": (
        f"<form id=all><div class=topMenu>{LINKS}</div><div class='wrap with-sidebar'>"
        "<div class=post>"
        f"<h1>Title</h1><p>{LONG_PARAGRAPHS[0]}</p><blockquote>{LONG_PARAGRAPHS[1]}</blockquote><p>{LONG_PARAGRAPHS[2]}</p></div>"
        f"<div class=commentList><div class=content>{LONG_PARAGRAPHS[3]}</div></div></div></form>",
        ["Title", *LONG_PARAGRAPHS[:3]],
    ),
    "nameless divisions": (
        f"<div>{LINKS}</div>"
        f"<div><h1>Title</h1><p>{LONG_PARAGRAPHS[0]}</p><p>{LONG_PARAGRAPHS[1]}</p><p>{LONG_PARAGRAPHS[2]}</p></div>"
        f"<div><h4>See also</h4>{LINKS}</div><div>&copy; 2020 Someone</div>",
        ["Title", *LONG_PARAGRAPHS[:3]],
    ),
    "meaningless names": (
        "<div class=x1><p>We use cookies. <a href=#>Accept</a></div><div class=x2><h1>Title</h1>"
        f"<div><p>{LONG_PARAGRAPHS[0]}<p>Yes.<p>{LONG_PARAGRAPHS[1]}</div></div><div class=x3><h3>Comments</h3>"
        f"<div><b>Kim</b><p>{LONG_PARAGRAPHS[2]}</div></div><div class=x4>Copyright 2020 Someone</div>",
        ["Title", LONG_PARAGRAPHS[0], "Yes.", LONG_PARAGRAPHS[1]],
    ),
    "topics and states among the classes": (
        f"<div class='page has-sidebar no-ads'><nav>{LINKS}</nav>"
        "<article class='post category-legal tag-social comments-open'><h1>Title</h1>"
        f"<p>{LONG_PARAGRAPHS[0]}</p></article><div id=comments><p>{'<p>'.join(LONG_PARAGRAPHS[1:])}</div></div>",
        ["Title", LONG_PARAGRAPHS[0]],
    ),
    "anchors named after headings": (
        f"<nav>{LINKS}</nav><article><h1>Title</h1><p>{LONG_PARAGRAPHS[0]}<h2 id=related-work>Related work"
        f"</h2><p>{LONG_PARAGRAPHS[1]}<h2 class=section-header>Results</h2><p>{LONG_PARAGRAPHS[2]}</article>",
        [
            "Title",
            LONG_PARAGRAPHS[0],
            "Related work",
            LONG_PARAGRAPHS[1],
            "Results",
            LONG_PARAGRAPHS[2],
        ],
    ),
    "inline furniture": (
        f"<nav>{LINKS}</nav><article><h1>Title</h1><span class=share>Tell a friend</span>"
        f"<p>{LONG_PARAGRAPHS[0]} <span class=ad>Buy now.</span></p><ins class=advert>{LONG_PARAGRAPHS[1]}</ins>"
        f"<pre>x = 1 <span class=comment># one</span></pre><p>{LONG_PARAGRAPHS[2]}</p></article>",
        ["Title", LONG_PARAGRAPHS[0], "x = 1 # one", LONG_PARAGRAPHS[2]],
    ),
    "custom elements": (
        f"<site-menu>Home About</site-menu><cookie-notice>{LONG_PARAGRAPHS[0]}</cookie-notice><main>"
        f"<h1>Title</h1><p>{LONG_PARAGRAPHS[1]}</p><promo-box>{LONG_PARAGRAPHS[2]}</promo-box><p>{LONG_PARAGRAPHS[3]}</p></main>",
        ["Title", LONG_PARAGRAPHS[1], LONG_PARAGRAPHS[3]],
    ),
    "comments longer than their article": (
        f"<header>{LINKS}</header><article><header><h1>Title</h1></header><p>{LONG_PARAGRAPHS[0]}</p>"
        f"<section class=comments><h2>Comments</h2><p>{'<p>'.join(LONG_PARAGRAPHS[1:])}</section></article>",
        ["Title", LONG_PARAGRAPHS[0]],
    ),
    "data table and linked paragraph": (
        f"<nav>{LINKS}</nav><div id=content><h1>Title</h1><p>{LONG_PARAGRAPHS[0]}</p><table><tr><th>Year"
        f"<th>Count<tr><td>2020<td>7</table><p><a href=/s>A source</a> agrees.<p>{LONG_PARAGRAPHS[1]}</div>",
        [
            "Title",
            LONG_PARAGRAPHS[0],
            "Year",
            "Count",
            "2020",
            "7",
            "A source agrees.",
            LONG_PARAGRAPHS[1],
        ],
    ),
    "table": (
        f"<table><tr><td>{LINKS}<td><h1>Title</h1><p>{LONG_PARAGRAPHS[0]}<p>{LONG_PARAGRAPHS[1]}</table>",
        ["Title", *LONG_PARAGRAPHS[:2]],
    ),
    "bare paragraphs": (
        f"<p>{LONG_PARAGRAPHS[0]}</p><p>{LONG_PARAGRAPHS[1]}</p>",
        LONG_PARAGRAPHS[:2],
    ),
    "bare text": (LONG_PARAGRAPHS[0], LONG_PARAGRAPHS[:1]),
    "tiny article": (
        f"<nav>{LINKS}</nav><article><p>Hi</p></article><footer>{LONG_PARAGRAPHS[0]}</footer>",
        ["Hi"],
    ),
    "only furniture": (
        f"<nav>{LINKS}</nav><aside><p>{LONG_PARAGRAPHS[0]}</aside><footer>{LONG_PARAGRAPHS[1]}</footer>",
        [],
    ),
}


@pytest.fixture(scope="module")
def model(spark, small_data) -> ChainModel:
    return train_extractor(label_pages(read_corpus(spark, small_data, "pages")))


def extract_main_blocks(model: ChainModel, markup: str) -> list[str]:
    page = Page(markup)
    return [
        block.text
        for block in compress(page.blocks, model.decode(extract_block_features(page)))
    ]


def test_parses_blocks_from_malformed_html():
    markup = (
        "<title>T</title><script>x='</p><p>no'</script><![bad]><p>a <b>b<br>c&amp;&#x41;&nbsp;\n d"
        "<p>1 < 2 &lt;i&gt;</i></span><div hidden>no</div><!-- <p>no --><li>in<i>line</i><li>e"
        f"&#{'0' * 5000}110;d"
    )
    assert [block.text for block in Page(markup).blocks] == [
        "a b c&A d",
        "1 < 2 <i>",
        "inline",
        "end",
    ]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    paths = np.array(list(product((0, 1), repeat=6)))
    for _ in range(20):
        scores, transitions = rng.normal(size=6), rng.normal(size=(2, 2))
        path_scores = paths @ scores + [
            sum(transitions[s] for s in pairwise((0, *path))) for path in paths
        ]
        model = ChainModel(dict(zip("abcdef", scores.tolist())), transitions.tolist())
        assert model.decode("abcdef") == paths[path_scores.argmax()].tolist()
        marginals = compute_pair_marginals(scores, transitions, np.array([0, 6]))[
            :, :, 1
        ].sum(axis=1)
        np.testing.assert_allclose(
            marginals, np.exp(path_scores) @ paths / np.exp(path_scores).sum()
        )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_hand_written_pages(model, name):
    markup, expected = PAGES[name]
    assert extract_main_blocks(model, markup) == expected


def test_accuracy_on_held_out_layouts(model):
    layouts = [
        SyntheticPage([*LONG_PARAGRAPHS, "Short one."], f"held out {seed}")
        for seed in range(300)
    ]
    pairs = [
        (set(extract_main_blocks(model, layout.html)), set(layout.article))
        for layout in layouts
    ]
    true_positives = sum(len(actual & expected) for actual, expected in pairs)
    assert (
        true_positives / sum(len(actual | expected) for actual, expected in pairs)
        > 0.96
    )


def test_extracts_articles_from_held_out_sample_pages(spark, medium_data, model):
    for row in extract_main_text(
        read_corpus(spark, medium_data, "pages"), model
    ).collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))


def test_handles_null_empty_long_nested_and_duplicate_pages(spark, model):
    long_html = "<article>" + f"<p>{LONG_PARAGRAPHS[0]}" * 5000
    nested_html = "<div>" * 20_000 + f"<article><p>{LONG_PARAGRAPHS[1]}"
    rows = [(None,), ("",), ("<",), (long_html,), (nested_html,), (nested_html,)]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, "html STRING")
    ).withColumn("text", F.lit(0))
    actual = [row.text for row in extract_main_text(pages_df, model).collect()]
    assert actual[:2] + actual[3:] == [
        "",
        "",
        "\n".join([LONG_PARAGRAPHS[0]] * 5000),
        LONG_PARAGRAPHS[1],
        LONG_PARAGRAPHS[1],
    ]


def test_model_trained_on_empty_input_extracts_no_text(spark):
    pages_df = create_local_df(spark, [], "html STRING")
    model = train_extractor(label_pages(pages_df))
    assert extract_main_blocks(model, PAGES["news"][0]) == []
    assert extract_main_text(pages_df, model).isEmpty()
