"""Tests for main text extraction on unseen pages. All pages are synthetic."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.extraction.boosting import fit_trees
from milepost.llm.extraction.dom import Forest
from milepost.llm.extraction.layouts import generate_page, generate_synthetic_pages
from milepost.llm.extraction.main_text import (
    decode,
    extract_main_text,
    fit_extractor,
    main_texts,
)
from tests.llm.texts import generate_prose, table, normalise_rows

TITLE, *PARAGRAPHS = BLOCKS = [
    generate_prose(n, words) for n, words in enumerate([6, 60, 3, 45])
]
ARTICLE = f"<h1>{TITLE}</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
OTHER = generate_prose("other", 70)
LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>Site</title><script>x="</p>"</script></head>
        <body><header><p>The Daily Site</p><nav><ul>{LINKS}</ul></nav></header>
        <div class="ad">{OTHER}</div><main><article>{ARTICLE}</article>
        <section id="comments"><h2>Comments</h2><article><p>{OTHER * 4}</p></article></section>
        </main><aside><p>{OTHER}</p></aside><footer>&copy; Site</footer></body></html>""",
    "named": f"""<body class="with-sidebar"><div id="cookieBanner">We use cookies.</div>
        <div id="menu"><ul>{LINKS}</ul></div><div class="wrap"><div class="post">{ARTICLE}
        <div class="share-bar"><a href=a>Share</a></div></div>
        <div class="comment-list"><div class="comment"><p>{OTHER}</p></div></div>
        <div id="sidebar"><h3>About</h3><p>{OTHER}</p></div></div><div id="footer">Imprint</div>""",
    "anonymous": f"""<div><ul>{LINKS}</ul></div><div><div>{ARTICLE}</div>
        <div><h3>More</h3><ul>{LINKS}</ul></div></div><div>2020. <a href=a>Terms</a></div>""",
    "table": f"""<TABLE><TR><TD><UL>{LINKS}</UL><TD>{ARTICLE}<TR><TD><A HREF=a>Mail</A></TABLE>""",
    "interrupted": f"""<article>{ARTICLE.replace("</p>", '</p><div class="advert">Buy</div>', 1)}
        <form><p>Subscribe to our letter</p><input></form><footer>Filed under news</footer>""",
    "bare": ARTICLE,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_synthetic_pages(spark))


def extract_text_blocks(page):
    return [text for text in Forest([page]).text if text]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert main_texts([LAYOUTS[layout]], model) == ["\n".join(BLOCKS)]


def test_accuracy_on_held_out_layouts(model):
    pages, expected_texts = zip(*(generate_page(f"held out {n}") for n in range(300)))
    actual, expected = (
        {(n, line) for n, text in enumerate(texts) for line in text.splitlines()}
        for texts in (main_texts(pages, model), expected_texts)
    )
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a &amp; b&nbsp;&#233;&#x41;&lt;i&gt; &am\n\t c </p>",
            ["a & b éA<i> &am c"],
        ),
        (
            "<p><b>one<br><p>t<i>w</i>o<li>three<li>four",
            ["one", "two", "three", "four"],
        ),
        ("<div>a<br>b<br> <br>c<p>d</p>e<hr>f</div>", ["a b", "c", "d", "e", "f"]),
        ('<p title="a>b">1 < 2<!-- <p>no --></span></p><![CDATA[x]]>', ["1 < 2"]),
        (
            "<style>p{}</style><p hidden>no<p>yes<button>no</button><svg/><script>no",
            ["yes"],
        ),
        ('<div style="display: none"><p>no</p></div><b><p>a</b>b</p><a href="', ["ab"]),
        ("<p>&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_extracts_text_blocks_from_malformed_html(page, blocks):
    assert extract_text_blocks(page) == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <div> </div> <li> <a> </a> <svg> < x </ ='".split())
    )
)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    forest = Forest(["".join(fragments), ""])
    nodes = np.arange(len(forest))
    assert (forest.parent <= nodes).all() and (nodes < forest.end).all()
    assert (forest.end <= forest.end[forest.parent]).all()


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(-9, 9), min_size=9, max_size=9))
def test_decode_returns_highest_scoring_consistent_mask(scores):
    forest = Forest(["<div><p>a</p><p>b</p>c</div><div></div>d"])

    def is_consistent(mask):
        has_child = np.bincount(forest.parent[1:], mask[1:], 9) > 0
        return (mask <= mask[forest.parent] & (has_child | (forest.chars > 0))).all()

    candidate_masks = filter(
        is_consistent, map(np.array, product([False, True], repeat=9))
    )
    decoded_mask = decode(forest, np.array(scores, float))
    assert is_consistent(decoded_mask)
    assert decoded_mask @ scores == max(mask @ scores for mask in candidate_masks)


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((5, 4000), np.float32)
    labels = (features[1] > 0.5) ^ (features[3] > 0.25)
    trees = fit_trees(features[:, :3000], labels[:3000], n_trees=30)
    assert ((trees.log_odds(features[:, 3000:]) > 0) == labels[3000:]).mean() > 0.95


def test_handles_edge_case_pages_and_empty_input(spark, model):
    paragraphs = [generate_prose(n, 20) for n in range(3000)]
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (None, "u", ARTICLE, "\n".join(BLOCKS)),
        *[(3, "u", "<nav><a href=a>Home</a></nav>", "")] * 2,
        (4, "u", "<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
        (5, "u", "<div>" * 20_000 + ARTICLE, "\n".join(BLOCKS)),
    ]
    schema = "page_id BIGINT, url STRING, html STRING, text STRING"
    actual = extract_main_text(table(spark, cases, schema), model).collect()
    assert normalise_rows(actual) == normalise_rows(
        (*case[:2], case[3]) for case in cases
    )
    assert extract_main_text(table(spark, [], schema), model).collect() == []
