"""Labelled page layouts for training the block labeller.

Main text and everything around it are put together from random elements with
the names that sites commonly use, and filled with sentences from real pages.
The sentences fall into any role, so only place, length and names tell.
"""

from __future__ import annotations

import random

from shelfprice.llm.html_blocks import Block

MAIN = ["article", "main", "main article", "div content", "div main content", "section post", "div article body", "div entry content",
        "div post content", "div story", "section article text", "td content", "div page main", "article post", "div text", "section body text"]
AROUND = ["nav", "nav menu", "header", "header site", "div header", "div nav", "div menu", "div navbar", "div breadcrumb", "div breadcrumbs",
          "aside", "aside sidebar", "div sidebar", "div widget", "div related", "section related posts", "div recommended", "div ad", "div ads",
          "div advert", "div advertisement", "div banner", "div sponsored", "div promo", "div cookie", "div cookie notice", "div consent",
          "div notice", "div alert", "div gdpr banner", "div newsletter", "div subscribe", "div popup", "form", "form search", "form login", "div form",
          "footer", "footer site", "div footer", "div copyright", "div legal", "div comments", "section comments", "div comment",
          "div comment list", "ol commentlist", "section comments area", "div disqus thread", "div discussion replies", "div share", "div social",
          "div toolbar", "div pagination", "div tags"]
PLAIN = ["div", "div wrap", "div container", "div row", "div inner", "section", "div col", "div page", "div site"]
TEXTS = ["p", "p", "p", "p", "h2", "h3", "ul li", "blockquote", "ol li", "div", "pre", "table tr td", "figure figcaption"]
LISTS = ["ul li", "ul li", "p", "div", "span", "h3", "label", "button", "p", "p"]


def _text(rng: random.Random, sentences: list[str], most: int) -> str:
    return " ".join(rng.choice(sentences) for _ in range(1 + int(most * rng.random() ** 2)))


def _around(rng: random.Random, sentences: list[str], above: list[str]) -> list[tuple[Block, bool]]:
    """A group of blocks that are not main text; some have much text, such as comments."""
    path = above + rng.choice(AROUND).split() + (rng.choice(PLAIN).split() if rng.random() < 0.3 else [])
    linked, words = rng.random() < 0.5, rng.random() < 0.4
    out = []
    for _ in range(1 + int(9 * rng.random() ** 2)):
        text = " ".join(_text(rng, sentences, 1).split()[:rng.randint(1, 4)]) if linked or words else _text(rng, sentences, 8)
        below = rng.choice(LISTS).split() if rng.random() < 0.8 else []
        out.append((Block(path + below, text, len(text) if linked else 0), False))
    return out


def layout(rng: random.Random, sentences: list[str]) -> list[tuple[Block, bool]]:
    """One page's blocks, each with whether it is main text."""
    above = ["html", "body"] + [w for _ in range(rng.randint(0, 2)) for w in rng.choice(PLAIN).split()]
    main = above + rng.choice(MAIN).split() + (rng.choice(PLAIN).split() if rng.random() < 0.3 else [])
    page = [b for _ in range(rng.randint(0, 4)) for b in _around(rng, sentences, above)]
    if rng.random() < 0.85:
        page.append((Block(main + (["header"] if rng.random() < 0.1 else []) + ["h1"], _text(rng, sentences, 1), 0), True))
    for _ in range(1 + int(14 * rng.random() ** 2)):
        text = _text(rng, sentences, 12 if rng.random() < 0.8 else 1)
        page.append((Block(main + (rng.choice(TEXTS).split() if rng.random() < 0.93 else []), text, len(text) // 5 if rng.random() < 0.1 else 0), True))
        if rng.random() < 0.07:
            page += _around(rng, sentences, main)
    return page + [b for _ in range(rng.randint(0, 4)) for b in _around(rng, sentences, above)]
