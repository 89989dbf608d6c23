"""Sketches against the shingle sets they stand for."""

import random

from pyspark.sql import functions as F

from shelfprice.llm import fingerprints as fp
from tests.llm.texts import edited, prose


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def pairs(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, sketch int")
    df = fp.fingerprint_documents(fp.fingerprint_documents(df, "a", "x"), "b", "y")
    x, y = F.col("x"), F.col("y")
    return df.select("a", "b", "x", "y", fp.resemblance(x, y).alias("alike"), fp.containment(x, y).alias("inside"),
                     fp.distinct_shingles(x).alias("n"), fp.from_text(fp.as_text(x)).alias("read")).collect()


def test_small_texts_are_exact(spark):
    rng = random.Random(5)
    texts = [prose(rng, n) for n in (1, 3, 4, 5, 6, 60, 120)] + [None, "", " \n ", "a  b\tc\nd e F", "A b c d e f", "same " * 90]
    for r in pairs(spark, [(a, b, 1) for a in texts for b in texts + [edited(rng, a or "", 2)]]):
        a, b = shingles(r.a), shingles(r.b)
        both = a & b
        if len(a | b) <= fp.KEPT:
            assert r.alike == (len(both) / len(a | b) if a | b else 1.0)
        if len(a) < fp.KEPT and len(a | b) < fp.KEPT:
            assert abs(r.inside - (len(both) / len(a) if a else 1.0)) < 1e-9
        assert r.n == len(a) and r.read == r.x == sorted(r.x)


def test_long_texts_are_close(spark):
    rng = random.Random(6)
    rows = []
    for _ in range(60):
        a, b = prose(rng, 1500), prose(rng, 1500)
        cut = rng.randrange(len(a))
        rows.append((a, a[:cut] + b[cut:], 1))
    found = pairs(spark, rows)
    errors = [abs(r.alike - len(shingles(r.a) & shingles(r.b)) / len(shingles(r.a) | shingles(r.b))) for r in found]
    inside = [abs(r.inside - len(shingles(r.a) & shingles(r.b)) / len(shingles(r.a))) for r in found]
    sizes = [abs(r.n / len(shingles(r.a)) - 1) for r in found]
    assert max(errors) < 0.16 and sum(errors) / 60 < 0.05
    assert sum(inside) / 60 < 0.1 and sum(sizes) / 60 < 0.12


def test_parts_merge_into_the_whole(spark):
    rng = random.Random(8)
    words = prose(rng, 900).split()
    parts = [" ".join(words[i:i + 104]) for i in range(0, 900, 100)]  # neighbours share four words
    rows = [("whole", " ".join(words)), *(("parts", p) for p in parts + parts[:2]), ("none", None), (None, "a b")]
    made = fp.fingerprint_documents(spark.createDataFrame(rows, "name string, text string"))
    found = {r.name: r.sketch for r in fp.merge_by(made, ["name"]).collect()}
    assert found["parts"] == found["whole"] and len(found["whole"]) == fp.KEPT
    assert found["none"] == [] and len(found[None]) == 1
    assert fp.merge_by(made.limit(0), ["name"]).collect() == []
