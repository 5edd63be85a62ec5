"""Test HTML block parsing, LSTM gradients, and main-text extraction on unseen layouts."""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
import pytest

from tallyfold.llm import extraction, lstm, queries
from tallyfold.llm.corpus import load
from tallyfold.llm.html_blocks import parse_leaf_blocks
from tallyfold.sources.tables import create_local_table
from tests.llm.support import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"

# A synthetic article embedded in page layouts that differ from the training pages.
TITLE = "The river rose in March"
PARAGRAPHS = [
    "The water reached the old mill on Tuesday, and by evening the lower road was closed to cars.",
    "Nobody was hurt.",
    "Engineers say that the dam held as designed, but that the spillway needs work before winter.",
    "The council meets next week to decide who pays for the repairs and when they are to begin.",
]
ARTICLE = f"<h1>{TITLE}</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
READER_COMMENT = (
    "<p>I have lived here for thirty years and never saw anything like it.</p>"
)
PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>The Gazette</h1>{LINKS}</header><main><article>{ARTICLE}
        <aside>{READER_COMMENT}</aside></article>
        <section id=comments><article>{READER_COMMENT * 9}</article></section>
        </main><form><label>Mail</label><button>Send</button></form><footer>{READER_COMMENT}</footer>""",
    "named": f"""<div class="page has-sidebar"><div class=cookieNotice>{READER_COMMENT}</div>
        <div id=top-menu>{LINKS}</div><div class="post tag-social">{ARTICLE}</div>
        <div class=comment-list>{READER_COMMENT * 3}</div><div class=sidebar>{READER_COMMENT}</div></div>""",
    "nameless": f"""<div><div>{LINKS}</div><div>{ARTICLE}</div><div><div><b>Ann</b>{READER_COMMENT}</div>
        <div><b>Bo</b>{READER_COMMENT}</div></div>
        <div>All rights reserved. <a href="/t">Terms</a></div></div>""",
}


@pytest.fixture(scope="module")
def labeller(spark, medium_source):
    return extraction.fit(with_conflicting_columns(load(spark, medium_source, "pages")))


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "<p>&lt;i&gt; &amp;amp; &#233;&#xE9; &copy &nope;</p>",
            ["<i> &amp; éé © &nope;"],
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c -->d',
            ["d"],
        ),
        (
            '<p hidden>a<p style="display: none">b</p><p title="a>b">c</div>d</p>',
            ["cd"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>1 < 2", ["a", "b", "c", "1 < 2"]),
        ("<![if x]><![odd]><p>a<a href='cut", ["a"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_blocks_from_malformed_html(page, expected):
    assert [block.text for block in parse_leaf_blocks(page)] == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = lstm.BiLstm(
        *(param.astype(float) for param in lstm.BiLstm.random(3, 2, rng))
    )
    lengths = np.array([2, 0, 5, 1])
    inputs = rng.normal(size=(8, 3))
    labels = rng.integers(2, size=8)

    def loss():
        return -np.log(np.abs(1 - labels - network.predict(inputs, lengths))).mean()

    for weights, gradient in zip(
        network, network.gradients(inputs, lengths, labels), strict=True
    ):
        for index in np.ndindex(weights.shape):
            base_loss = loss()
            weights[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_lstm_uses_bidirectional_context():
    """Timesteps between the start and end markers are positive and identifiable only by context."""
    rng, examples = np.random.default_rng(1), []
    for start, end in rng.integers(12, size=(300, 2)):
        steps = np.arange(12)
        markers = np.stack([steps == start, steps == end], axis=1).astype(np.float32)
        examples.append((markers, ((start < steps) & (steps < end)).astype(np.float32)))
    network = lstm.train(examples[:200], hidden=8, updates=300)
    inputs, labels = map(np.concatenate, zip(*examples[200:], strict=True))
    assert ((network.predict(inputs, np.full(100, 12)) > 0.5) == labels).mean() > 0.99


@pytest.mark.parametrize("site", PAGE_LAYOUTS)
def test_extracts_only_article_from_unseen_layouts(labeller, site):
    assert extraction.extract_main_texts([PAGE_LAYOUTS[site]], labeller) == [
        "\n".join([TITLE, *PARAGRAPHS])
    ]


def test_training_examples_include_article_surrounded_by_long_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr(lstm, "train", lambda examples, **_: examples)
    page = f"<nav>{LINKS * 8}</nav><article>{ARTICLE}</article><footer>{READER_COMMENT * 40}</footer>"
    ((features, labels),) = extraction.fit(
        create_local_table(spark, [(1, "a", page)], PAGES_SCHEMA), layouts=0
    )
    assert labels.tolist() == [0] * 40 + [1] * 5 + [0] * 40
    assert len(features) == 85


def test_extracts_text_from_edge_case_pages(spark, labeller):
    long_page = f"<nav>{LINKS}</nav><article>{ARTICLE * 2000}</article><footer>{READER_COMMENT}</footer>"
    rows = [
        (1, "a", None),
        (None, None, ""),
        (2, "b", f"<nav>{LINKS}"),
        *[(3, "c", long_page)] * 2,
    ]
    pages = with_conflicting_columns(
        create_local_table(spark, rows, PAGES_SCHEMA)
    ).withColumnRenamed("word", "text")
    actual = [row["text"] for row in extraction.extract(pages, labeller).collect()]
    assert actual == ["", "", "", *["\n".join([TITLE, *PARAGRAPHS] * 2000)] * 2]
    assert extraction.extract(pages.limit(0), labeller).collect() == []


@pytest.mark.parametrize("rows", [[], [(1, "a", None), (2, "b", "<script>x</script>")]])
def test_fit_and_extract_handle_blank_pages(spark, rows):
    pages = create_local_table(spark, rows, PAGES_SCHEMA)
    assert extraction.extract(pages, extraction.fit(pages)).collect() == [
        (*row, "") for row in rows
    ]


def test_extracts_articles_from_pages_outside_training_sample(spark, large_source):
    pages = pd.read_parquet(f"{large_source}/pages.parquet")
    actual = pages.merge(
        queries.page_texts(spark, large_source).toPandas(), validate="1:1"
    )
    assert len(actual) == len(pages)
    for page in actual.itertuples():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        lines = [
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        ]
        assert (page.text, page.n_chars) == ("\n".join(lines), len(page.text))
