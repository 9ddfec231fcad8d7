"""Tests for main-text extraction. All pages defined here, malformed or not, are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import values
from tillwatch.llm.corpus import read_corpus_table
from tillwatch.llm.pages.blocks import extract_blocks
from tillwatch.llm.pages.extraction import fit_block_labeller, with_main_text
from tillwatch.llm.pages.lstm import BiLstm, init_lstm
from tillwatch.llm.queries import main_texts

ARTICLE_BLOCKS = [
    "Rain at last",
    f"{generate_text(1, 70)}.",
    "Short.",
    f"{generate_text(2, 40)}.",
    f"{generate_text(3, 90)}.",
]
ARTICLE_HTML = f"<h1>{ARTICLE_BLOCKS[0]}</h1>" + "".join(
    f"<p>{text}</p>" for text in ARTICLE_BLOCKS[1:]
)
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/">{generate_text(n, 2)}</a>' for n in range(5))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><div>user{n} says:</div><p>{generate_text(n, 25)}.</p></div>"
    for n in (9, 10, 11)
)
LAYOUTS = {
    "semantic tags": f"""<header><p>Daily w1</p><nav>{LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        </article><section id=comments><h2>Comments</h2>{COMMENTS_HTML}</section></main>
        <aside><p>{generate_text(5, 60)}.</p></aside><form><label>Email</label></form>
        <footer>w2</footer>""",
    "class names": f"""<body class="has-sidebar"><div class=cookieNotice>{generate_text(6, 20)}.</div>
        <div class=top-menu>{LINKS_HTML}</div><div id=content><div class=post-body>{ARTICLE_HTML}</div>
        <div class=comment-list>{COMMENTS_HTML}</div></div><div class=sidebar>{generate_text(7, 50)}.</div>""",
    "furniture inside the article": "<article>"
    + ARTICLE_HTML.replace(
        "<p>Short", f"<div class=ad>{generate_text(8, 15)}.</div><p>Short"
    )
    + f"<div class=share>{LINKS_HTML}</div><footer>Tags: w1</footer></article>",
    "no declarations": f"""<div>{LINKS_HTML}</div><div><div class=x1>{ARTICLE_HTML}</div>
        <div class=x2><h3>Comments</h3>{COMMENTS_HTML}</div></div><div>© w3 All rights reserved.</div>""",
    "a layout table": f"""<table><tr><td>{LINKS_HTML}</td><td>{ARTICLE_HTML}</td></tr>
        <tr><td>© w3 All rights reserved.</td></tr></table>""",
    "nothing but the article": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return fit_block_labeller(read_corpus_table(spark, small_dir, "pages"))


def extract_block_texts(page):
    return [block.text for block in extract_blocks(page)]


def extract_article_text(page):
    parts = re.split(
        "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts
    )
    return "\n".join(filter(None, texts))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a\n\tb&amp;<b>c</b>d &#x1F4E6;&lt;p&gt;<p>e<br>f",
            ["a b&cd 📦<p>", "e", "f"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style>a<!-- <p>b -->',
            ["a"],
        ),
        ("a<span hidden>b<p>c</p></span>d<p style='display: none'>e<p>f", ["ad", "f"]),
        (
            "<p>a <svg><path/><text>b</text></svg><button><div>c</div></button>d",
            ["a d"],
        ),
        ("<div>a<p><b>b</div>c</b></i>d", ["a", "b", "cd"]),
        ('<P title="a>b">1 < 2<![odd]> &nosuch; x', ["1 < 2 &nosuch; x"]),
    ],
)
def test_extracts_text_blocks(page, expected):
    assert extract_block_texts(page) == expected


@given(
    st.lists(
        st.sampled_from([*"<>/![]-&#;=\"' xa1", "<p>", "</p>", "<a", "<svg>", "</div>"])
    )
)
def test_arbitrary_markup_yields_normalized_non_empty_blocks(fragments):
    assert all(
        text == " ".join(text.split()) != ""
        for text in extract_block_texts("".join(fragments))
    )


@pytest.mark.parametrize("unclosed", ["<a ", "<!-- ", '<a b="', "<script>", "<![x "])
def test_skips_long_runs_of_unclosed_markup(unclosed):
    assert extract_block_texts("<p>text" + unclosed * 200_000) == ["text"]


def test_out_of_range_character_reference_becomes_replacement_character():
    assert extract_block_texts(f"&#{'9' * 5000};&#{'0' * 5000}65;") == ["\ufffdA"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(*(5 * weights.astype(float) for weights in init_lstm(3, 2, rng)))
    vectors = rng.normal(size=(7, 3))
    offsets = np.array([0, 2, 2, 7])
    labels = rng.random(7)

    def compute_loss():
        log_odds = network.log_odds(vectors, offsets)
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    for weights, gradients in zip(network, network.gradient(vectors, offsets, labels)):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_block_scores_use_bidirectional_context_within_page_only():
    rng = np.random.default_rng(0)
    network = init_lstm(3, 4, rng)
    vectors = rng.normal(size=(8, 3))
    offsets = np.array([0, 5, 8])
    baseline = network.log_odds(vectors, offsets)
    vectors[2] += 1
    assert (network.log_odds(vectors, offsets) != baseline).tolist() == [True] * 5 + [
        False
    ] * 3


def test_extracts_articles_from_mostly_unseen_sample_pages(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    pages = values(read_corpus_table(spark, sf_dir, "pages"), "page_id", "url", "html")
    expected = [
        (*key, extract_article_text(page), len(extract_article_text(page)))
        for *key, page in pages
    ]
    assert values(main_texts(spark, sf_dir)) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(spark, labeller, layout):
    pages = spark.createDataFrame([(LAYOUTS[layout],)], "html string").coalesce(1)
    assert with_main_text(pages, labeller).first().text.split("\n") == ARTICLE_BLOCKS


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [f"{generate_text(n, 12)}." for n in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<script>only()</script>", ""),
        (f"<nav>{LINKS_HTML}</nav>", ""),
        *[(f"{'<div>' * 50_000}<article>{ARTICLE_HTML}", "\n".join(ARTICLE_BLOCKS))]
        * 2,
        (
            f"<article><p>{'<p>'.join(paragraphs)}</article><footer>w1",
            "\n".join(paragraphs),
        ),
    ]
    rows = [(None, page, expected, "stale") for page, expected in cases]
    schema = "page_id long, html string, expected string, text string"
    pages = with_conflicting_columns(spark.createDataFrame(rows, schema))
    extracted = with_main_text(pages, labeller)
    assert extracted.columns == pages.columns
    assert values(extracted.selectExpr("text = expected")) == [(True,)] * len(cases)


def test_training_uses_all_blocks_of_long_page(spark, monkeypatch):
    sequence_lengths = set()
    original_gradient = BiLstm.gradient

    def gradient_spy(network, vectors, offsets, labels):
        sequence_lengths.update(np.diff(offsets).tolist())
        return original_gradient(network, vectors, offsets, labels)

    monkeypatch.setattr(BiLstm, "gradient", gradient_spy)
    page = "<article>" + "".join(f"<p>{generate_text(n, 12)}." for n in range(300))
    fit_block_labeller(
        spark.createDataFrame([(page,)], "html string"), composed_pages=0, steps=2
    )
    assert sequence_lengths == {300}


def test_handles_empty_input(spark):
    pages = spark.createDataFrame([], "html string")
    assert (
        with_main_text(
            pages, fit_block_labeller(pages, composed_pages=9, steps=2)
        ).count()
        == 0
    )
