"""What drives listing prices, and which products depart from it."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators.leave_out import predictions_without_own_rows
from shelfprice.operators.least_squares import explained, moments_by, moments_of
from shelfprice.operators.modeling import complete_rows
from shelfprice.plans.backtesting import LEVELS, SLOPES
from shelfprice.plans.listings import FEATURE_COLUMNS, apply_feature_state, fit_feature_state, transform_listings
from shelfprice.plans.modeling import LABEL, checkpointed, processed_and_state
from shelfprice.sources.tables import raw_listings

TITLE = "product_title"


def _usable():
    """Every feature and the price are present and finite."""
    finite = complete_rows(FEATURE_COLUMNS, LABEL)
    for c in [*SLOPES, LABEL]:
        finite = finite & (F.abs(F.col(c).cast("double")) < float("inf"))
    return finite


def _model_columns() -> list:
    """The measures and the price as doubles, and the title's indicators as one level from 1 on."""
    return [F.array_position(F.array(*LEVELS), 1).cast("int").alias("level"), *[F.col(c).cast("double").alias(c) for c in [*SLOPES, LABEL]]]


def variance_shares(rows: DataFrame) -> DataFrame:
    """``share``, ``alone`` and ``unique_part`` of each feature in the variance of price that a linear model explains.

    Features overlap, so what one adds depends on those that are in the model already. ``share``
    averages it over all orders (the Shapley value). All subsets are fitted
    from one row of sums per title level, so the rows are read once. Without rows, or
    with a constant price, all three are NULL.
    """
    levels = [moments_of(r) for r in moments_by(rows, ["level"], [*SLOPES, LABEL]).collect()]
    features = [*SLOPES, TITLE]
    total = levels[0] if levels else None
    for m in levels[1:]:
        total = total + m
    schema = "feature string, share double, alone double, unique_part double"
    if total is None or total.products[-1, -1] <= 0:
        return rows.sparkSession.createDataFrame([(f, None, None, None) for f in features], schema)
    whole, within = total.products[-1, -1], sum(m.products for m in levels)

    def r2(chosen: frozenset) -> float:
        columns = [i for i, f in enumerate(SLOPES) if f in chosen]
        # With the title in the model each level has its own intercept; the rest explains what varies within levels.
        part = whole - within[-1, -1] + explained(within, columns) if TITLE in chosen else explained(total.products, columns)
        return min(max(float(part / whole), 0.0), 1.0)

    known = {frozenset(s): r2(frozenset(s)) for n in range(len(features) + 1) for s in combinations(features, n)}
    every, out = frozenset(features), []
    for f in features:
        # How many of all orders put exactly the features of s before f, as a share.
        share = sum((known[s | {f}] - known[s]) / (len(features) * math.comb(len(features) - 1, len(s))) for s in known if f not in s)
        out.append((f, max(share, 0.0), known[frozenset([f])], known[every] - known[every - {f}]))
    return rows.sparkSession.createDataFrame(out, schema)


def attribute_price_variance(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the price variance each of the eight model features accounts for."""
    processed, _ = processed_and_state(spark, folder)
    return variance_shares(processed.distinct().where(_usable()).select(*_model_columns()))


def priced_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct model rows of each ``asin`` whose price was stated, not filled."""
    transformed = transform_listings(raw_listings(spark, folder), keep=["asin"])
    stated = transformed.withColumn("stated", F.col("product_price").isNotNull())
    processed = apply_feature_state(stated, fit_feature_state(transformed), keep=["asin", "stated"])
    return processed.where(F.col("stated") & _usable()).select("asin", *_model_columns()).distinct()


def find_mispriced_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's mean price beside the one that a linear model of all other products expects."""
    found = predictions_without_own_rows(checkpointed(priced_rows(spark, folder)), "asin", "level", len(LEVELS), SLOPES, LABEL)
    return found.select("asin", F.col("n").alias("listings"), F.col("actual").alias("price"), F.col("expected").alias("expected_price"),
                        (F.col("actual") - F.col("expected")).alias("gap"))
