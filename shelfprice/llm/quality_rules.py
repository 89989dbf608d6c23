"""A quality classifier made of a few rules over text statistics.

Small trees are grown on labelled texts. Every path from a root is a rule, a
conjunction of thresholds. A logistic regression with an L1 penalty weighs the
rules and drops most of them. What is left is a plain Spark column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.statistics import NAMES, text_statistics

FIT_ROWS = 8000  # labelled rows that are fitted at most, chosen by a hash of their id
TREES, DEPTH = 12, 3
PENALTY = 0.002
SEED = 17

Condition = tuple[str, bool, float]  # a statistic, whether it is at most the threshold, the threshold


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, statistics: str) -> Column:
        """The probability of good quality, from a column that holds the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule, statistics), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...], statistics: str) -> Column:
    out = F.lit(True)
    for name, at_most, threshold in rule:
        value = F.col(statistics).getField(name)
        out = out & (value <= threshold if at_most else value > threshold)
    return out


def _paths(node, before: tuple[Condition, ...] = ()) -> list[tuple[Condition, ...]]:
    """The path to every node below a tree's root."""
    if node.subtreeDepth() == 0:
        return [before] if before else []
    split = node.split()
    name, threshold = NAMES[split.featureIndex()], float(split.threshold())
    below = [p for at_most, child in ((True, node.leftChild()), (False, node.rightChild()))
             for p in _paths(child, (*before, (name, at_most, threshold)))]
    return ([before] if before else []) + below


def fit_rules(docs: DataFrame, labels: DataFrame) -> RuleModel:
    """Learns from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

    At most ``FIT_ROWS`` labelled rows are fitted. Labels that are null are
    left out. With labels of one kind only, every text gets the same score; with
    none at all it is 1, so that nothing is rejected.
    """
    chosen = (labels.select("doc_id", F.col("label").cast("double").alias("label")).where("doc_id is not null and label in (0, 1)")
              .orderBy(F.xxhash64("doc_id", F.lit(SEED)), "doc_id").limit(FIT_ROWS))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by FIT_ROWS
            .select("label", text_statistics("text").alias("s")).repartition(1).persist())  # few small rows, many passes
    try:
        kinds = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        if len(kinds) < 2:
            return RuleModel(-50.0 if 0.0 in kinds else 50.0, ())
        points = rows.select("label", array_to_vector(F.array(*[F.col("s").getField(n) for n in NAMES])).alias("features"))
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, minInstancesPerNode=5).fit(points)
        rules = sorted({tuple(sorted(p)) for tree in forest.trees for p in _paths(tree._java_obj.rootNode())})
        if not rules:
            return RuleModel(math.log(kinds[1.0] / kinds[0.0]), ())
        tested = rows.select("label", array_to_vector(F.array(*[holds(r, "s").cast("double") for r in rules])).alias("features"))
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=100).fit(tested)
        weights = lasso.coefficients.toArray()
        return RuleModel(float(lasso.intercept), tuple((r, float(w)) for r, w in zip(rules, weights) if w))
    finally:
        rows.unpersist()


def with_quality(docs: DataFrame, model: RuleModel, column: str = "score") -> DataFrame:
    """``docs`` with every whole text's score; null and empty texts are scored by their all-zero statistics."""
    return (docs.select("*", text_statistics("text").alias("__statistics"))
            .withColumn(column, model.score("__statistics")).drop("__statistics"))
