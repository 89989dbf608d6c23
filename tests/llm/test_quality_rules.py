"""The rule ensemble on held-out texts, and its column expression."""

import random

from shelfprice.llm.quality_rules import RuleModel, fit_rules, with_quality
from shelfprice.llm.statistics import NAMES, measure
from tests.llm.texts import prose


def sample(rng, i):
    text = prose(rng, rng.randrange(20, 200))
    kind = i % 5
    if kind == 0:
        text = " ".join(w for w in text.split()[:20] for _ in range(15))
    elif kind == 1:
        text = " ".join(w.upper() + "!!" for w in text.split())
    return i, text, float(kind > 1)


def test_held_out_texts(spark):
    rng = random.Random(3)
    rows = [sample(rng, i) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label double")
    model = fit_rules(docs, docs.where("doc_id < 300").select("doc_id", "label"))
    assert 0 < len(model.rules) < 60
    right = [(r.score >= 0.5) == (r.label == 1) for r in with_quality(docs.where("doc_id >= 300"), model).collect()]
    assert sum(right) / len(right) > 0.97


def test_odd_rows_and_labels(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "x" * 100_000, None)], "doc_id long, text string, score double")
    rule = ((("log_words", True, 0.0),), 2.0)
    got = {r.doc_id: r.quality for r in with_quality(docs, RuleModel(-1.0, (rule,)), "quality").collect()}
    assert round(got[1], 4) == round(got[2], 4) == 0.7311 and got.keys() == {1, 2, 3}
    empty = spark.createDataFrame([], "doc_id long, label double")
    assert fit_rules(docs, empty) == RuleModel(50.0, ())
    assert fit_rules(docs, spark.createDataFrame([(3, 0.0), (2, None)], "doc_id long, label double")) == RuleModel(-50.0, ())
    assert len(measure("one two")) == len(measure(None)) == len(NAMES)
