"""The back-off model against a plain version held in dictionaries, and its sums over the vocabulary."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from shelfprice.llm import katz
from tests.llm.texts import prose

END = "</s>"


def tokens(text):
    return (text or "").lower().split() + [END]


def plain_scores(rows):
    """Scores of all rows and the model's conditional probability, from whole-corpus dictionaries."""
    single, pairs = Counter(), Counter()
    for _, text, held in rows:
        if not held:
            t = tokens(text)
            single.update(t)
            pairs.update((a, b) for a, b in zip([END] + t, t))
    of = lambda counts: katz.discounts(np.array([0] + [sum(c == r for c in counts) for r in range(1, 7)]))
    d1, d2 = of(single.values()), of(pairs.values())
    total = sum(single.values())
    cut = lambda d, c: (d[c] if c <= katz.DISCOUNTED else 1) * c
    alone = {w: cut(d1, c) / total for w, c in single.items()}
    unknown = 1 - sum(alone.values())
    after = {}
    for (a, b), c in pairs.items():
        after.setdefault(a, {})[b] = cut(d2, c) / single[a]
    for a, seen in after.items():
        most = single[a] / (single[a] + 1)
        if (mass := sum(seen.values())) > most:
            after[a] = {b: p * most / mass for b, p in seen.items()}

    def chance(a, b):
        seen = after.get(a, {})
        if b in seen:
            return seen[b]
        return (1 - sum(seen.values())) / (1 - sum(alone[w] for w in seen)) * alone.get(b, unknown)

    scores = {i: sum(math.log10(chance(a, b)) for a, b in zip([END] + tokens(t), tokens(t))) for i, t, _ in rows}
    return scores, single, chance


@pytest.mark.parametrize("block, spread", [(1 << 20, 256), (700, 1_000_000)])
def test_matches_plain_model(spark, monkeypatch, block, spread):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randrange(0, 150), 300), i % 5 == 0) for i in range(90)]
    rows += [(100, None, False), (101, "", True), (102, "W1 w1 w2 " * 300, False), (103, "never seen words", True)]
    df = spark.createDataFrame(rows, "doc_id long, text string, held boolean").repartition(3)
    # Small blocks and many spread histories make every exchange cross parts.
    monkeypatch.setattr(katz, "BLOCK_TOKENS", block)
    monkeypatch.setattr(katz, "SPREAD_HISTORIES", spread)
    got = {r.doc_id: r for r in katz.score_texts(df, "held").collect()}
    want, single, chance = plain_scores(rows)
    assert set(got) == set(want)
    n, v = sum(single.values()), len(single)
    for i, text, held in rows:
        t = tokens(text)
        assert got[i].score == pytest.approx(want[i], rel=1e-9), i
        assert got[i].base_score == pytest.approx(sum(math.log10((single[w] + 1) / (n + v + 1)) for w in t))
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (held, len(t), sum(w in single for w in t), n)
    for history in [END, "w1", "w0", "w77", "absent"]:
        assert sum(chance(history, w) for w in single) + chance(history, "absent") == pytest.approx(1)


def test_pairs_of_rare_words_count_as_seen(spark):
    rows = [(i, prose(random.Random(i), 80, 50), False) for i in range(20)]
    rows += [(50, "rare1 rare2", False), (51, "rare3 rare4", False), (60, "rare1 rare2", True), (61, "rare1 rare4", True)]
    got = {r.doc_id: r.score for r in katz.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held boolean"), "held").collect()}
    assert got[60] == pytest.approx(got[50]) and got[60] > got[61] + 1


def test_nothing_to_train_on(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = katz.score_texts(df, "true").collect()
    assert all(r.train_tokens == 0 and r.n_known == 0 and math.isfinite(r.score) for r in rows) and len(rows) == 2
    assert katz.score_texts(df.limit(0), "false").count() == 0
