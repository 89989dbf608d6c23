"""Ranked terms equal those of picking one at a time, ties included."""

import random

import pytest

from shelfprice.plans import term_selection
from shelfprice.plans.term_selection import rank_terms


def greedy(hits):
    covers = {}
    for term, product in hits:
        covers.setdefault(term, set()).add(product)
    total, seen, rows = len({p for _, p in hits}), set(), []
    while len(seen) < total:
        best = min(covers, key=lambda t: (-len(covers[t] - seen), t.encode()))
        new = len(covers[best] - seen)
        seen |= covers[best]
        rows.append((len(rows) + 1, best, len(covers[best]), new, len(seen) / total))
    return rows


@pytest.mark.parametrize("terms, products, hits, candidates", [(40, 300, 900, 12), (60, 60, 90, 3), (25, 40, 400, 1), (3, 2000, 2500, 12)])
def test_equals_greedy_picking(spark, monkeypatch, terms, products, hits, candidates):
    monkeypatch.setattr(term_selection, "CANDIDATES", candidates)
    rng = random.Random(terms)
    names = [rng.choice(["é", "Z", "a ", "a", "ｆ", "😀", ""]) + str(i % 9) * (i % 4) + str(i) for i in range(terms)]
    rows = [(names[int(terms * rng.random() ** 2)], f"B{rng.randrange(products)}") for _ in range(hits)]
    found = rank_terms(spark.createDataFrame(rows + rows[:50], "search_term string, asin string")).collect()
    assert [tuple(r) for r in found] == greedy(rows)


def test_no_listings(spark):
    assert rank_terms(spark.createDataFrame([], "search_term string, asin string")).collect() == []
