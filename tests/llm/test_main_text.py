"""Main text of unseen layouts, and of odd pages."""

import random

import numpy as np
import pytest

from shelfprice.llm.block_labeller import PATH_SIZE, WORD_SIZE, Labeller, features, pad
from shelfprice.llm.html_blocks import Block, blocks
from shelfprice.llm.main_text import extract_main_text, train_labeller
from shelfprice.llm.page_layouts import layout
from tests.llm.texts import prose

PAGE = """<!DOCTYPE html><html><head><title>No title</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></nav><div class="cookie-notice">We use cookies. Accept them please.</div>
<article><h1>The &amp; title</h1><p>First <b>bo</b>ld&nbsp;text.<br>After   a break.<p>Second part &lt;here&gt;. It goes on for some words more.
<div class="ad">Buy this now. It is cheap.</div><p>Third part ends.</article>
<section class="comments"><div class="comment"><p>I liked this text very much. It was long.</p></div></section>
<aside class="sidebar"><p>Related things to read.</p></aside><form><label>Your name</label></form><footer>&copy; 2020 A Site</footer>"""


@pytest.fixture(scope="module")
def labeller():
    rng = random.Random(1)
    return train_labeller([prose(rng, rng.randrange(3, 15)) + "." for _ in range(500)], layouts=900)


def test_slopes_match_differences():
    rng = np.random.default_rng(1)
    model = Labeller(3)
    rows = [rng.normal(size=(n, model.weights["forth"].shape[0] - 16)) * 0.2 for n in (4, 2)]
    x, real = pad(rows)
    truth = (rng.random(real.shape) > 0.5).astype(float)

    def loss():
        p = model._chances(x, real)[0]
        return -(np.where(real, truth * np.log(p) + (1 - truth) * np.log(1 - p), 0)).sum() / real.sum()

    slopes = model._slopes(x, real, truth)
    for name, at in [("out", (3,)), ("forth", (5, 7)), ("forth", (-2, 20)), ("back", (9, 33)), ("back", (-1, 50))]:
        old = model.weights[name][at]
        model.weights[name][at] = old + 1e-5
        up = loss()
        model.weights[name][at] = old - 1e-5
        down = loss()
        model.weights[name][at] = old
        assert slopes[name][at] == pytest.approx((up - down) / 2e-5, rel=1e-4, abs=1e-9)


def test_unseen_layouts(labeller):
    rng = random.Random(77)
    pages = [layout(rng, [prose(rng, 9) + "." for _ in range(50)]) for _ in range(150)]
    found = dict(labeller.main_text([[b for b, _ in p] for p in pages]))
    right = [m == g for n, p in enumerate(pages) for (_, m), g in zip(p, found[n])]
    assert sum(right) / len(right) > 0.97


def test_pages(spark, labeller):
    want = "The & title First bold text. After a break. Second part <here>. It goes on for some words more. Third part ends."
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", PAGE.replace("First", "word " * 30_000 + "First"))]
    pages = spark.createDataFrame([(*r, 3) for r in rows], "page_id long, url string, html string, text int")
    got = {r.page_id: r for r in extract_main_text(pages, labeller).collect()}
    assert got[1].text == want and got[1].n_chars == len(want)
    assert got[2].text == got[3].text == got[4].text == "" and got[2].url is None
    assert got[5].text == want.replace("First", "word " * 30_000 + "First")
    assert extract_main_text(pages.limit(0), labeller).count() == 0


def test_open_elements_and_inline_text():
    found = blocks("<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e</table>f<i>g</i>h")
    assert [b.text for b in found] == ["a", "b", "c", "d", "e", "fgh"]
    assert [b.path.count("li") for b in found] == [1, 2, 1, 0, 0, 0]


def test_all_words_of_a_block_count():
    start, end = "one " * 200, "two " * 200
    long, turned = features([Block(["p"], start + end, 0), Block(["p"], end + start, 0)])[:, PATH_SIZE:PATH_SIZE + WORD_SIZE]
    assert long == pytest.approx(turned, abs=1e-4) and long.sum() == pytest.approx(1, abs=1e-4)
