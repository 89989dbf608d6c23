"""Near-duplicate groups against a brute-force join."""

import random
import re

import numpy as np
import pyarrow as pa

from shelfprice.llm import ngram_join
from shelfprice.llm.text import shingle_hashes, shingles_of_texts, utf8, word_hashes
from tests.llm.texts import edited, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set()


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    low = {}
    for i, (doc_id, _) in enumerate(rows):
        low[find(i)] = min(low.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), low[find(i)]) for i, (doc_id, _) in enumerate(rows))


def result(df):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(df).collect())


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    bases = [prose(rng, n) for n in (12, 40, 90, 200, 700)]
    passage = prose(rng, 60)
    texts = [prose(rng, rng.randrange(1, 120)) for _ in range(60)]
    for base in bases:
        texts += [edited(rng, base, rng.randrange(0, 2 + len(base) // 90)) for _ in range(14)]
        texts += [base.upper(), base + " " + prose(rng, 3), passage + " " + base]
    texts += [None, "", " \t\n", "one", "one", "ONE", "one two", "a b c d", "a b c d e", "x " * 400, "x " * 90, "É é", "é é"]
    rng.shuffle(texts)
    rows = [(1000 - 3 * i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert result(df) == expected(rows)


def test_chains_and_small_tiles(spark, monkeypatch):
    """Neighbours in a chain of slowly changing texts link, its ends do not; blocks are searched in many pieces."""
    monkeypatch.setattr(ngram_join, "TILE", 3)
    rng = random.Random(8)
    words = prose(rng, 400).split()
    rows = [(i, " ".join(words[8 * i:8 * i + 110])) for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(df) == expected(rows)
    assert len({c for _, _, c in result(df)}) == 1


def test_empty_table_and_extra_columns(spark):
    assert result(spark.createDataFrame([], "doc_id long, text string")) == []
    rows = [(4, "a b c d e f", "x", 1, None), (2, "A b c d e f", None, 2, 3), (2, "other words", "y", 2, 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, set_id string, n long, component_id long")
    assert result(df) == [(2, 1, 2), (2, 2, 2), (4, 2, 2)]


def test_bound_never_loses_a_similar_pair():
    rng = np.random.default_rng(3)
    universe = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    sets = [np.unique(rng.choice(universe[:300 + 40 * i], 250)) for i in range(12)]
    sets += [np.unique(np.concatenate((s[10:], rng.choice(universe, 10)))) for s in sets]
    vectors = np.stack([ngram_join.fold(ngram_join.count_vector(s), 16) for s in sets])
    a, b = ngram_join.close_points(vectors, np.array([len(s) for s in sets]), np.arange(len(sets)))
    found = {frozenset(p) for p in zip(a.tolist(), b.tolist())}
    similar = {frozenset((i, j)) for i in range(len(sets)) for j in range(i)
               if 4 * len(np.intersect1d(sets[i], sets[j])) >= 3 * len(np.union1d(sets[i], sets[j]))}
    assert len(similar) >= 12 and similar <= found


def test_short_texts_hashed_together_give_the_shingles_of_each_alone():
    texts = ["a b c d e f", None, "", "  ", "one two", "x", "y z ", " a b c d e", "long " * 60_000, "a b c d e f g h"]
    together = list(shingles_of_texts(pa.array(texts).slice(1), 5))
    alone = [shingle_hashes(word_hashes(utf8(t)), 5) for t in texts[1:]]
    assert [s.tolist() for s in together] == [s.tolist() for s in alone]


def test_packed_count_vectors_keep_large_counts():
    small, large = np.arange(16, dtype=np.int32), np.full(32, 70_000, np.int32)
    one, two = ngram_join.folded([ngram_join.unpacked(ngram_join.packed(v)) for v in (small, large)])
    assert one.tolist() == small.tolist() and two.tolist() == [140_000] * 16


def test_pairs_are_compared_on_all_groups_they_share(monkeypatch):
    monkeypatch.setattr(ngram_join, "COUNTS_AT_ONCE", 100)
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 3000, np.uint64)
    sets = [np.unique(np.concatenate((base[:n - e], rng.integers(0, 2**63, e, np.uint64)))) for n in (20, 90, 100, 1000, 1100) for e in (0, 3, 15, n // 4)]
    vectors, sizes = [ngram_join.count_vector(s) for s in sets], np.array([len(s) for s in sets])
    a, b = np.triu_indices(len(sets), 1)
    kept = ngram_join.still_close(vectors, sizes, a, b)
    for i, j, keep in zip(a, b, kept):
        groups = min(len(vectors[i]), len(vectors[j]))
        bound = np.minimum(ngram_join.fold(vectors[i], groups), ngram_join.fold(vectors[j], groups)).sum()
        assert keep == (7 * bound >= 3 * (sizes[i] + sizes[j]))
        assert keep or 7 * len(np.intersect1d(sets[i], sets[j])) < 3 * (sizes[i] + sizes[j])
    assert 0 < kept.sum() < len(kept)
    assert not len(ngram_join.still_close(vectors, sizes, a[:0], b[:0]))
