"""Benchmark items are found in texts that hold them, and nowhere else."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfprice.llm.decontamination import find_items, fingerprint, mark_contaminated, shingles, similarity, words
from tests.llm.texts import edited, prose


def test_leaks(spark):
    rng = random.Random(9)
    items = [prose(rng, n) for n in (8, 15, 30, 31, 60, 200)] + ["tiny item"]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(90, None), (91, " ")], "item_id long, text string")
    rows, want = [], set()
    for i in range(60):
        text = prose(rng, 80)
        if i % 3 == 0:
            item = i // 3 % len(items)
            leak = items[item] if i % 2 else items[item].upper().replace(" ", "\n", 3)
            if item in (4, 5) and i % 2:
                leak = edited(rng, leak, 1)
            text, _ = f"{text} {leak} {prose(rng, 30)}", want.add((i, item))
        rows.append((i, text))
    rows += [(100, None), (101, ""), (102, items[2]), (102, "other")]
    want.add((102, 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_items(docs, benchmark).collect()} == want
    marked = mark_contaminated(docs.where("doc_id <> 102").withColumn("word", F.lit(1)), benchmark).collect()
    assert {r.doc_id for r in marked if r.contaminated} == {d for d, _ in want if d != 102} and len(marked) == 62
    clashing = docs.where("doc_id <> 102").selectExpr("doc_id", "text", "'x' item_ids", "1 item_id", "2 tokens", "3 contaminated", "4 hash")
    again = mark_contaminated(clashing, benchmark)
    assert {r.doc_id: r.item_ids for r in again.collect()} == {r.doc_id: r.item_ids for r in marked}
    assert again.columns == ["doc_id", "text", "item_id", "tokens", "hash", "contaminated", "item_ids"]
    assert find_items(docs, benchmark.limit(0)).count() == find_items(docs.limit(0), benchmark).count() == 0


def test_edited_copies_of_short_items(spark):
    rng = random.Random(12)
    items = [prose(rng, 18 + i % 8) for i in range(60)]
    rows, want = [], {}
    for i, item in enumerate(items):
        w = item.split(" ")
        copies = [["new1", *w[1:-1], "new2"], [*w[:-2], "new1", "new2"], ["new1", "new2", *w[2:]], [*w[:-1], "new1", w[-1]], [w[0], "new1", *w[1:]]]
        for k, copy in enumerate(copies):
            rows.append((10 * i + k, f"{prose(rng, 40)} {' '.join(copy)} {prose(rng, 40)}"))
            windows = [plain_similarity(rows[-1][1].lower().split()[a:a + len(w)], item.lower().split()) for a in range(80)]
            if max(windows) >= 0.75:
                want[10 * i + k, i] = max(windows)
    assert len(want) > 200
    found = find_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    got = {(r.doc_id, r.item_id): r.similarity for r in found.collect()}
    assert got == pytest.approx(want)


def plain_similarity(one, two):
    a, b = (Counter(tuple(t[i:i + 5]) for i in range(len(t) - 4)) for t in (one, two))
    return (a & b).total() / (a | b).total()


def test_similarity_weighs_repeats(spark):
    df = spark.createDataFrame([("a b c d e f", "a b c d e f g"), ("a b a b a b a b", "a b a b a b"), ("x", "x"), ("x", "y")], "a string, b string")
    got = df.select(similarity(shingles(words(F.col("a"))), shingles(words(F.col("b"))))).collect()
    assert [round(r[0], 4) for r in got] == [0.6667, 0.5, 1.0, 0.0]
    prints = df.select(fingerprint(words(F.col("a"))).alias("p"), fingerprint(words(F.lower("a"))).alias("q")).collect()
    assert all(r.p == r.q and 0 <= r.p < 2**60 for r in prints)
