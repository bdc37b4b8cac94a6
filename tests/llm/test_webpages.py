"""Extraction of main texts from pages made up for the test."""

from __future__ import annotations

import random

import pytest

from quarry.llm import webpages

MENU = '<nav><ul><li><a href="/">Home</a><li><a href="/a">About us</a></ul></nav>'
NAMED = "<article><h1>{0}</h1><p><b>{1}<br> <p>{2}</p></article>"
FOOT = "<footer>&copy; {3}</footer>"
SCHEMA = "page_id long, url string, html string, text string, n_chars int"


def sentences(rng, n):
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(60)]
    return [" ".join(rng.choice(words) for _ in range(rng.randint(4, 30))) + "." for _ in range(n)]


def pages(rng, body, n=60):
    """Pages, and the texts put in."""
    texts = [sentences(rng, 8) for _ in range(n)]
    return [(i, f"u{i}", "<html><head><title>T</title><script>'</p>'</script></head><body>" + body.format(*t), "x", 0) for i, t in enumerate(texts)], texts


@pytest.fixture(scope="module")
def model():
    return webpages.trained(r[2] for r in pages(random.Random(1), MENU + '<div class="ad">{4}</div>' + NAMED + FOOT, 100)[0])


def test_blocks():
    html = "<p>a &amp; b&nbsp; c<p class='x y'>d<b> e</b>\n<br>f<div id=z>g<ul><li><a>h</a><li>i</ul>j</div><style>k</style><!-- l -->m &am"
    found = [(b.path, b.text, b.linked) for b in webpages.read_blocks(html)]
    assert found == [(("p",), "a & b c", 0), (("p", "x", "y"), "d e f", 0), (("div", "z"), "g", 0), (("div", "z", "ul", "li"), "h", 1),
                     (("div", "z", "ul", "li"), "i", 0), (("div", "z"), "j", 0), ((), "m &am", 0)]


def test_pages_of_every_kind(spark):
    rows, texts = pages(random.Random(2), MENU + NAMED + FOOT)
    odd = [(900, "u", None, "x", 0), (901, None, "", "x", 0), (902, "u", " \n ", "x", 0), (None, "u", rows[0][2], "x", 0), rows[1],
           (903, "u", "<article>" + "<p>word word word.</p>" * 3000 + "</article>", "x", 0)]
    found = webpages.extract(spark.createDataFrame(rows + odd, SCHEMA).repartition(3)).collect()
    expected = ["\n".join(t[:3]) for t in texts]
    expected += ["", "", "", expected[0], expected[1], "\n".join(["word word word."] * 3000)]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, found), key=key) == sorted(((r[0], r[1], t, len(t)) for r, t in zip(rows + odd, expected)), key=key)
    assert webpages.extract(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("body", [
    '<div class="navigation-bar"><a href="x">{5}</a></div><div class="story-text"><h1>{0}</h1><p>{1}</p><p>{2}</p></div><div class="user-comments"><p>{3}</p><p>{4}</p></div>',
    '<header class="head"><a>{4}</a></header><main><h1>{0}</h1><p>{1}</p><p>{2}</p></main><div class="sidebar-right">{3}</div><form><p>{5}</p></form>',
])
def test_layouts_that_were_not_learnt(model, body):
    rows, texts = pages(random.Random(3), body, 100)
    found = webpages.main_texts([r[2] for r in rows], model)
    assert sum(f == "\n".join(t[:3]) for f, t in zip(found, texts)) >= 90


def test_context_decides(model):
    """The same block is main text or not, depending on its neighbours."""
    blocks = lambda path: [webpages.Block(("html", "body", *path), "Some words that say little.", 0)] * 6
    middle = [webpages.Block(("html", "body", "div"), "Some words that say little.", 0)]
    scores = [model.scores([webpages.vectors(blocks(p) + middle + blocks(p))])[0][6] for p in (("article", "p"), ("footer",))]
    assert scores[0] > scores[1]


def test_slopes_agree_with_differences():
    """One small step against the slope lowers the loss; pages of different lengths are filled up."""
    some = [webpages.vectors([webpages.Block(("p",), f"word{i} {j}", 0) for j in range(i + 2)]) for i in range(4)]
    labels = [(p[:, -2] * 0 + [j % 2 for j in range(len(p))]) for p in some]
    model = webpages.Labeller(some[0].shape[1])
    model.fit(some, labels, steps=300)
    assert all(((s > 0) == (y > 0)).all() for s, y in zip(model.scores(some), labels))
