"""Block parsing, and the block labeller on layouts that it has not seen.  All pages here are made up."""

from __future__ import annotations

import numpy as np
import pytest
from ratingflow.llm.blocks import Paths, text_blocks
from ratingflow.llm.labeller import BlockLabeller, Leaves
from ratingflow.llm.layouts import MAIN, Layouts
from ratingflow.llm.main_text import extracted_texts, fitted_labeller, main_texts

STOCK = ["The boat left the harbour at dawn. Nobody had slept, and the wind was cold. They sailed north for three days.",
         "Der Zug fährt um acht Uhr. Wir warten am Gleis, es regnet. Danach gehen wir nach Hause und essen.",
         "Prices rose again in March. Analysts expect a slower year, but exports grew by two percent. Banks stayed calm."] * 3
PAGE = """<!doctype html><html><head><title>Harbour</title><script>if (a < b) document.write("<p>no</p>")</script></head><body>
<div class="topnav"><a href="/">Start</a> <a href="/x">Archive</a></div><div class="cookie-bar">We store cookies. <button>Fine</button></div>
<div class="entry"><h1>The&nbsp;harbour &amp; the sea</h1><p>The boat left
  the <b>har</b>bour at dawn.<br>Nobody had slept, and it was cold.<p>They sailed north &lt;slowly&gt; for three days.</p>
<div class="ad-slot">Buy boats now!</div><p>The end came as a surprise to everyone on board.</p></div>
<div id="comment-section"><h3>2 comments</h3><div class="comment">Great story. I liked the part about the boat.</div></div>
<div class="page-footer">© 2020 Harbour news"""


@pytest.fixture(scope="module")
def labeller():
    return fitted_labeller(STOCK)


def test_blocks_of_broken_markup():
    blocks = text_blocks("a<p>b <b>c<br>d<p>e</i></div>f<!-- x <p>y --><style>p</style> < 3 &lt;p&gt;<ul><li>g<li><a href='>'>h</a> ij", Paths())
    assert [b.text for b in blocks] == ["a", "b c d", "e", "f < 3 <p>", "g", "h ij"]
    assert [round(b.linked, 2) for b in blocks] == [0, 0, 0, 0, 0, 0.25]
    assert text_blocks("", Paths()) == text_blocks("<p> <!-- a", Paths()) == text_blocks("<script>a", Paths()) == []


def test_slopes_equal_differences_of_the_loss():
    layouts, paths = Layouts(STOCK, 3), Paths()
    pages = [text_blocks(layouts.page(), paths) for _ in range(3)]
    main = np.array([b.text.startswith(MAIN) for page in pages for b in page], np.float32)
    leaves = Leaves.of(pages, paths)
    slopes: dict = {}
    model = BlockLabeller()
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    model._update = lambda slope, rate: slopes.update(slope)
    model.learn(leaves, main, 0)
    for name, at in {"marks": (leaves.mark[4], 2), "words": (leaves.word[9], 1), "in_a": (5, 30), "back_b": (3, 50), "gate_a": (80,)}.items():
        losses = []
        for step in (1e-2, -2e-2):
            model.p[name][at] += step
            losses.append(model.learn(leaves, main, 0))
        model.p[name][at] += 1e-2
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-2, rel=0.05, abs=2e-5)


def test_finds_the_main_text_in_other_layouts(labeller):
    layouts, right = Layouts(STOCK, 1234), 0
    for _ in range(200):
        page = layouts.page()
        main = " ".join(b.text.removeprefix(MAIN) for b in text_blocks(page, Paths()) if b.text.startswith(MAIN))
        right += main_texts([page.replace(MAIN, "")], labeller) == [main]
    assert right >= 180


def test_element_names_that_were_not_taught(labeller):
    assert main_texts([PAGE], labeller) == [
        "The harbour & the sea The boat left the harbour at dawn. Nobody had slept, and it was cold. "
        "They sailed north <slowly> for three days. The end came as a surprise to everyone on board."]


def test_odd_tables(spark):
    schema = "page_id long, html string, text string, path string"
    article = "<nav><a>Home</a></nav><article><h1>Title here</h1>" + "<p>The boat left the harbour at dawn.</p>" * 3000 + "</article>"
    rows = [(1, None, "old", "x"), (2, "", None, None), (3, article, "old", "x"), (3, article, "old", "x"), (None, "<p>", "", "")]
    found = extracted_texts(spark.createDataFrame(rows, schema).repartition(3)).collect()
    assert found[0].asDict().keys() == {"page_id", "path", "text"}
    want = "Title here" + " The boat left the harbour at dawn." * 3000
    assert sorted((r.page_id or 0, r.text) for r in found) == [(0, ""), (1, ""), (2, ""), (3, want), (3, want)]
    assert extracted_texts(spark.createDataFrame([], schema)).collect() == []
