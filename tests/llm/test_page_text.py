"""Main text of pages: held-out layouts, pages written by hand (made up for the test), and odd ones."""

import numpy as np
import pytest

from tripstar.llm import page_layouts, page_text


@pytest.fixture(scope="module")
def labeller():
    return page_layouts.general_labeller()


def test_blocks_of_new_layouts(labeller):
    right = total = 0
    for page in page_layouts.layout_pages(300, seed=7):
        wanted = [page_text.MARK in text for text in page_text.Page(page).texts]
        scores = labeller.scores([page_text.Page(page.replace(page_text.MARK, ""))])[0]
        right, total = right + sum((scores > 0) == wanted), total + len(wanted)
    assert right / total > 0.98


BLOG = """<!doctype html><html><head><title>Harbour walk</title><style>p{}</style></head><body class="has-sidebar">
<header class="site-header"><a href="/">The Daily Walk</a></header>
<nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul></nav>
<div id="cookie-notice"><p>We use cookies to improve this site.</p><button>Accept all</button></div>
<main><article><h1>A walk along the harbour</h1>
<p>We set out   at seven,&nbsp;when the boats&#8217; lamps were <b>still</b> lit.</p>
<div class="advert">Buy new boots today</div>
<ul><li>Bread<li>Cheese &amp; apples</ul>
<p>By noon the fog was gone.<br>We walked home.</p></article>
<section class="comments"><h3>Comments</h3><div class="comment"><b>Ann</b><p>Lovely walk, I was there last year.</p></div></section>
</main><aside class="sidebar"><h3>Most read</h3><a href="/x">Ten bridges</a></aside>
<form><label>Email address</label><input></form>
<script>document.write("<p>no</p>")</script><footer>&copy; The Daily Walk</footer>"""


def test_a_page_with_everything_around_the_article(labeller):
    assert labeller.main_texts([BLOG]) == [
        "A walk along the harbour\n\nWe set out at seven, when the boats’ lamps were still lit.\n\nBread\n\n"
        "Cheese & apples\n\nBy noon the fog was gone. We walked home."
    ]


def test_one_page_at_a_time_or_many(labeller, monkeypatch):
    """Padding, and reading long pages in parts, change no score."""
    pages = [page_text.Page(p) for p in page_layouts.layout_pages(20, seed=8)]
    alone = [labeller.scores([page])[0] for page in pages]
    monkeypatch.setattr(page_text, "STEPS", 5)
    for one, other in zip(alone, labeller.scores(pages)):
        assert np.allclose(one, other, atol=1e-4)


def test_gradients():
    """Against the change of the loss for a small change of a weight."""
    pages = [page_text.Page(f"<p>{'one two ' * i}</p><nav>menu</nav>" * i) for i in (1, 2, 3)]
    for backwards in (False, True):
        network, blocks = page_text.Direction(1), page_text.Blocks(pages, 0, 6, backwards)
        network.weights = {name: w.astype(float) for name, w in network.weights.items()}
        start = (np.zeros((3, page_text.CELLS)),) * 2
        found = network.gradients(blocks, lambda scores: scores)
        for name, at in (("inputs", (int(blocks.inputs[0]), 3)), ("cells", (2, 20)), ("gates", (50,)), ("score", (4,))):
            losses = []
            for change in (1e-2, -2e-2):
                network.weights[name][at] += change
                losses.append((network.scores(blocks, start)[0].astype(float) ** 2).sum() / 2)
            network.weights[name][at] += 1e-2
            assert np.isclose((losses[0] - losses[1]) / 2e-2, found[name][at], rtol=0.02, atol=1e-4), name


def test_odd_pages(spark, labeller):
    rows = [None, "", "no markup", "<article>", "<!-- open", "<script>open", "<p>a<p>" * 3000, "<b>" * 3000 + "x", "&#xD800;</p></p>"]
    pages = spark.createDataFrame([(i, h, "in the way") for i, h in enumerate(rows)], "page_id long, html string, text string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_main_text(pages, labeller).collect()}
    assert len(found) == len(rows) and all(found[i] == "" for i in (0, 1, 3, 4, 5))
    assert page_text.extract_main_text(pages.limit(0), labeller).count() == 0
