"""Weights, scores and ranks equal those of a plain version."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from shelfprice.llm import target_sampling
from shelfprice.llm.target_sampling import draw_towards_target
from tests.llm.texts import prose

SCHEMA = "doc_id long, text string, rank string, score string"


def plain(docs, target, percent, least, buckets, longest):
    def features(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = {i: features(t) for i, t in docs}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for x in target for b in features(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = {}
    for i, (_, f) in found.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f)) // len(f) if f else 0
        rows[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    eligible = sorted((i for i, (n, _) in found.items() if n >= least), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(eligible[:percent * len(eligible) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


@pytest.mark.parametrize("percent, longest", [(10, 1), (50, 3), (100, 1)])
def test_equals_plain_version(spark, percent, longest):
    rng = random.Random(3)
    docs = [(i, prose(rng, rng.randrange(5, 200), 300)) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "!? ,"), (1003, "É日本 ÀB\x00c\x7fD—e " * 9), (1004, "long Words, " * 20000), (1005, docs[0][1])]
    target = [prose(rng, 50, 40) for _ in range(5)] + [None, ""]
    found = draw_towards_target(spark.createDataFrame([(*d, "x", None) for d in docs], SCHEMA).repartition(4),
                                spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int"), percent, longest_run=longest).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain(docs, target, percent, 20, 10_000, longest)
    assert len(found) == len(docs)


def test_ties_and_repeated_rows(spark, monkeypatch):
    """Without noise, equal texts have equal scores; the smaller id is drawn first."""
    monkeypatch.setattr(target_sampling, "_gumbel", lambda seed: target_sampling.F.lit(0))
    text = "same words " * 12
    rows = spark.createDataFrame([(i, text, "", "") for i in (5, 3, 9, 3, None)], SCHEMA)
    found = draw_towards_target(rows, spark.createDataFrame([], "text string"), percent=80).collect()
    assert sorted((r.rank, r.doc_id) for r in found if r.rank) == [(1, None), (2, 3), (3, 3), (4, 5)]
    assert draw_towards_target(rows.limit(0), rows).collect() == []
