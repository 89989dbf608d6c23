"""The price index against least squares over all product and month effects."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfprice.plans.price_trends import elasticities, monthly_price_index, price_index


def rows_of(rng, products, months):
    """Prices made up for this test."""
    return [(dt.date(2025, m, 1), f"p{i}", 10 * m + run, float(np.exp(rng.normal() + i / 9)))
            for i in range(products) for m in months if rng.random() < 0.5 for run in range(rng.integers(1, 3))]


def plain_index(rows):
    cells = {}
    for month, asin, _, price in set(rows):
        cells.setdefault((asin, month), []).append(np.log(price))
    asins, months = sorted({a for a, _ in cells}), sorted({m for _, m in cells})
    design = np.array([[*[float(a == x) for x in asins], *[float(m == x) for x in months[1:]]] for a, m in cells])
    effects = np.linalg.lstsq(design, np.array([np.mean(v) for v in cells.values()]), rcond=None)[0]
    return dict(zip(months, 100 * np.exp([0.0, *effects[len(asins):]])))


def test_index(spark):
    rng = np.random.default_rng(3)
    rows = rows_of(rng, 40, range(1, 8))
    schema = "month date, asin string, run_id long, price double"
    df = spark.createDataFrame(rows + rows[:20], schema)
    found = {r.month: r.price_index for r in price_index(df).collect()}
    assert found == pytest.approx(plain_index(rows)) and found[dt.date(2025, 1, 1)] == 100
    # Neither one product's price level nor products of a single month move the index.
    moved = df.withColumn("price", F.when(F.col("asin") == "p3", F.col("price") * 7).otherwise(F.col("price")))
    alone = [(dt.date(2025, 4, 1), "single", 1, 1e6), (dt.date(2025, 12, 1), "late", 1, 2.0), (dt.date(2025, 12, 1), "late", 1, 2.0)]
    again = {r.month: r for r in price_index(moved.union(spark.createDataFrame(alone, schema))).collect()}
    assert {m: r.price_index for m, r in again.items() if m.month < 12} == pytest.approx(found)
    assert tuple(again[dt.date(2025, 12, 1)])[1:] == (1, 0, None)
    assert price_index(df.limit(0)).count() == 0


def test_index_of_listings(spark, sf001):
    found = monthly_price_index(spark, sf001).orderBy("month").collect()
    assert found[0].price_index == 100 and all(r.matched <= r.products and r.price_index > 0 for r in found)


def test_elasticity_of_exact_responses(spark):
    """Units follow the price exactly, at another level for each product; all numbers are made up for this test."""
    rows = [("t" if p < 3 else None, f"p{p}", run, int(10**6 * 4**p), 10.0) for p in range(5) for run in (1, 2)]
    rows += [(t, a, 3, units // 4, price * 2) for t, a, run, units, price in rows if run == 1]
    rows += [("flat", "q", 1, 5, 3.0), ("flat", "q", 2, 9, 3.0), ("single", "s", 1, 5, 3.0)]
    found = {(r.level, r.product_title): r for r in elasticities(spark.createDataFrame(
        rows + rows[:3], "product_title string, asin string, run_id long, units int, price double")).collect()}
    assert set(found) == {("all", None), ("title", "t"), ("title", None), ("title", "flat")}
    assert tuple(found["title", "t"])[2:4] == (3, 9) and found["title", "t"].elasticity == pytest.approx(-2)
    assert found["title", "t"].std_error == pytest.approx(0, abs=1e-6)
    assert tuple(found["title", "flat"])[2:] == (1, 2, None, None)
