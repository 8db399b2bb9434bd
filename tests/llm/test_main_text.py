"""Main text of web pages: blocks, example layouts and pages written by hand. All page texts are made up for these tests."""

import numpy as np
import pytest

from tillroll.llm.blocks import page_blocks
from tillroll.llm.layouts import example_pages
from tillroll.llm.main_text import label_pages, learn_main_text, main_text

STORY = ["Bridge opens after ten years", "The new bridge over the river was opened on Monday, ten years after the first plans were drawn.",
         "Thousands of people came to walk across it. Some had waited since the early morning & brought their breakfast.",
         "The next bridge is planned for the south of the town."]
BODY = "<h1>{}</h1><p>{}</p>\n<p>{}<p>{}".format(*[s.replace("&", "&amp;") for s in STORY])
PAGES = {
    "blog": f"""<!doctype html><title>Bridge</title><script>if (a < b) document.write("<p>no</p>")</script><body><header><div class="logo">Town
        news</div><nav><ul><li><a href=/>Home<li><a href=/>Sport</ul></nav></header><div class="cookie-notice"><p>We use cookies to make this
        site better for you. <a href=/>Accept</a></div><article class="post">{BODY}</article><section class="comments"><h3>2 comments</h3>
        <div class="comment"><p>I was there too and it was a wonderful day for all of us.</div><div class="comment"><p>Ten years! That is far too long.
        </div></section><footer>© Town news</footer>""",
    "old": f"""<div id="header"><a href="/">Town</a></div><div id="navigation"><a href="/">Home</a> | <a href="/">Sport</a></div>
        <div id="content">{BODY}</div><div class="sidebar"><h3>Most read</h3><ul><li><a href="/">Man finds a shoe</a><li><a href="/">Rain again</a>
        </ul></div><form><label>Your e-mail</label><input name=q><button>Subscribe</button></form><div id="footer">Copyright Town, all rights reserved.</div>""",
    "advert inside": f"""<nav><a href=/>News</a></nav><main>{BODY}<div class="ad">Buy two shoes and get a third one free today.</div></main>
        <aside><p>Related</p><a href=/>Other bridges</a></aside><footer><p>Imprint</p></footer>""",
}


@pytest.fixture(scope="module")
def model():
    return learn_main_text()


def test_blocks_of_broken_markup():
    blocks = page_blocks("<p>a <b>bold</b>\n word&amp;more<p><b>next<br>line<p>third</b></div> tail<!-- <p>no --><style>p{}</style><li>x<li><a>y")
    assert [b.text for b in blocks] == ["a bold word&more", "next line", "third", "tail", "x", "y"]
    assert blocks[-1].links == 1 and blocks[-1].path[-2:] == ["li", "a"] and blocks[0].path[0] == "p"
    assert page_blocks(None) == page_blocks("") == page_blocks("<div> \n</div>") == []


def test_held_out_layouts(model):
    """Blocks of layouts that were not learned from."""
    pages = list(example_pages(300, seed=5))
    blocks = [page_blocks(html) for html, _ in pages]
    right = [(np.isin([b.text for b in page], text.split("\n")) == kept) for page, kept, (_, text) in zip(blocks, label_pages(blocks, model), pages)]
    assert np.concatenate(right).mean() > 0.985


def test_pages_written_by_hand(spark, model):
    rows = [(name, html, "x") for name, html in PAGES.items()] + [("null", None, "x"), ("empty", "", "x"), ("null", None, "x")]
    pages = spark.createDataFrame(rows, "page string, html string, text string")
    found = pages.select("page", main_text(pages, model).alias("found")).collect()
    assert len(found) == len(rows)
    for page, text in found:
        assert text == ("" if page in ("null", "empty") else "\n".join(STORY)), page
    empty = spark.createDataFrame([], "html string")
    assert empty.select(main_text(empty, model)).count() == 0


def test_long_page_equals_a_short_one(model):
    """A page of several pieces gets the labels that it gets as one."""
    from tillroll.llm import main_text as module
    pages = [page_blocks("<nav><a>menu</a></nav><article>" + "<p>Some more words of a long story, told at length.</p>" * 70 + "</article><footer>end")] * 2
    whole = label_pages(pages, model)
    kept, module.STEPS = module.STEPS, 16
    try:
        pieces = label_pages(pages, model)
    finally:
        module.STEPS = kept
    assert all((a == b).all() for a, b in zip(whole, pieces)) and whole[0].sum() == 70
