"""Exact duplicates against plain grouping, and the filter's two kinds of error."""

import hashlib
import random
import re

import numpy as np
import pytest

from shelfprice.llm import exact_dedup
from shelfprice.llm.exact_dedup import exact_duplicates
from shelfprice.llm.fuse_filter import FuseFilter
from tests.llm.texts import prose


@pytest.mark.parametrize("count", [0, 1, 2, 3, 50, 1000, 60_000])
def test_filter_holds_every_key(count):
    rng = np.random.default_rng(count)
    keys, others = (rng.integers(0, 2**64, n, dtype=np.uint64) for n in (count, 50_000))
    made = FuseFilter.build(np.concatenate((keys, keys[:5])))
    assert made.may_hold(keys).all()
    assert made.may_hold(others).mean() < 0.01
    if count > 10_000:
        assert len(made.slots) < 1.25 * count


def plain(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("screened", [0, 10**6])
def test_matches_grouping(spark, monkeypatch, screened):
    monkeypatch.setattr(exact_dedup, "SCREENED_DIGESTS", screened)
    rng = random.Random(2)
    texts = [prose(rng, rng.randrange(1, 40)) for _ in range(80)]
    texts += [t.upper() if rng.random() < 0.5 else t for t in rng.choices(texts[:20], k=150)] + ["", None, "", " ", "É", "é"]
    rng.shuffle(texts)
    rows = [(7 * i - 50, t, "clash") for i, t in enumerate(texts)]
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(plain(text), []).append(doc_id)
    want = sorted((d, max(g), len(g), d == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g)
    df = spark.createDataFrame(rows, "doc_id long, text string, bucket string").repartition(5)
    for batches in (1, 3):
        assert sorted(map(tuple, exact_duplicates(df, batches).collect())) == want


def test_repeated_rows_keep_one(spark):
    df = spark.createDataFrame([(3, "a"), (3, "A"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    rows = exact_duplicates(df).collect()
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in rows)
    assert got == [(0, 0, 1), (0, 3, 4), (1, 3, 4), (3, 3, 4), (3, 3, 4)]
    assert sum(r.kept for r in rows if r.group_size == 4) == 1
    assert exact_duplicates(df.limit(0)).count() == 0
