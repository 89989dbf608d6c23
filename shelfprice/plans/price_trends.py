"""How prices move over the months, and how sales respond to them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.functions.casting import clean_double
from shelfprice.functions.sales import parse_sales_volume
from shelfprice.operators.least_squares import solve
from shelfprice.sources.tables import raw_listings


def _is_price(c):
    return (c > 0) & (c < float("inf"))


def _linked(months: list, links: dict) -> list:
    """The months that a chain of shared products links to the first one, in order."""
    reached, open_ = {months[0]}, [months[0]]
    while open_:
        now = open_.pop()
        for other in months:
            if other not in reached and (min(now, other), max(now, other)) in links:
                reached.add(other)
                open_.append(other)
    return [m for m in months if m in reached]


def price_index(prices: DataFrame) -> DataFrame:
    """``products``, ``matched`` and ``price_index`` (first month: 100) of every month.

    ``prices`` has ``month``, ``asin``, ``run_id`` and a positive ``price``; repeated rows count once. The
    logarithm of a product's mean price in a month is an effect of the product plus one of the month. Taking
    out the product effects leaves, for two months, only how far the products that
    both have moved between them. So one row per pair of months reaches the driver.
    """
    monthly = prices.distinct().groupBy("asin", "month").agg(F.avg(F.ln("price")).alias("log"))
    products = monthly.groupBy("asin").agg(F.collect_list(F.struct("month", "log")).alias("held"))
    pairs = (products.select(F.size("held").alias("months"), "held", F.explode("held").alias("a"))
             .select("months", "a", F.explode("held").alias("b")).where("a.month <= b.month"))
    sums = pairs.groupBy(F.col("a.month").alias("a"), F.col("b.month").alias("b")).agg(
        F.count(F.lit(1)).alias("products"), F.count_if(F.col("months") > 1).alias("matched"),
        F.sum(1 / F.col("months")).alias("weight"), F.sum((F.col("b.log") - F.col("a.log")) / F.col("months")).alias("rise")).collect()
    schema = "month date, products long, matched long, price_index double"
    months = sorted(r["a"] for r in sums if r["a"] == r["b"])
    if not months:
        return prices.sparkSession.createDataFrame([], schema)
    links = {(r["a"], r["b"]): r for r in sums if r["a"] != r["b"]}
    linked = _linked(months, links)
    place = {m: i for i, m in enumerate(linked)}
    weights, rises = np.zeros((len(linked), len(linked))), np.zeros(len(linked))
    for (a, b), r in links.items():
        if a in place and b in place:
            i, j = place[a], place[b]
            weights[[i, j], [i, j]] += r["weight"]
            weights[[i, j], [j, i]] -= r["weight"]
            rises[i] -= r["rise"]
            rises[j] += r["rise"]
    # The first month's effect is 0, so its row and column fall away.
    effects = np.concatenate(([0.0], solve(weights[1:, 1:], rises[1:])))
    return prices.sparkSession.createDataFrame(
        [(r["a"], r["products"], r["matched"], float(100 * np.exp(effects[place[r["a"]]])) if r["a"] in place else None)
         for r in sums if r["a"] == r["b"]], schema)


def monthly_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """The price level of every calendar month (UTC), each product compared only with itself."""
    month = F.trunc(F.to_utc_timestamp("fetched_at", F.current_timezone()), "month").alias("month")
    rows = raw_listings(spark, folder).select(month, "asin", "run_id", clean_double(F.col("product_price")).alias("price"))
    return price_index(rows.where(_is_price(F.col("price"))))


def elasticities(sales: DataFrame) -> DataFrame:
    """Slope of log units on log price within products, per title and over all, with its standard error.

    ``sales`` has ``product_title``, ``asin``, ``run_id`` and positive ``units`` and ``price``;
    repeated rows count once. Each product is reduced to its centred sums before products are added up, so neither a
    popular title nor a popular product meets in one task. Products with one observation tell
    nothing and are left out.
    """
    levels = F.explode(F.array(F.lit("title"), F.lit("all"))).alias("level")
    title = F.when(F.col("level") == "title", F.col("product_title")).alias("product_title")
    seen = (sales.distinct().select("*", levels).select("level", title, "asin", "run_id", "units", "price").distinct()
            .withColumns({"x": F.ln("price"), "y": F.ln("units")}))
    n = F.count(F.lit(1))
    products = seen.groupBy("level", "product_title", "asin").agg(
        n.alias("n"), (F.var_pop("x") * n).alias("xx"), (F.covar_pop("x", "y") * n).alias("xy"), (F.var_pop("y") * n).alias("yy"),
        (F.min("price") < F.max("price")).alias("moved")).where("n > 1")
    sums = products.groupBy("level", "product_title").agg(
        n.alias("products"), F.sum("n").alias("observations"), F.sum(F.when(F.col("moved"), F.col("xx"))).alias("xx"),
        F.sum("xy").alias("xy"), F.sum("yy").alias("yy"))
    slope = F.try_divide(F.col("xy"), F.col("xx"))
    free = F.nullif(F.col("observations") - F.col("products") - 1, F.lit(0))
    left = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    return sums.select("level", "product_title", "products", "observations", slope.alias("elasticity"),
                       F.when(slope.isNotNull(), F.sqrt(F.try_divide(left / free, F.col("xx")))).alias("std_error"))


def estimate_price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """How units sold respond to price changes of the same product, per title and over all."""
    rows = raw_listings(spark, folder).select(
        "product_title", "asin", "run_id", parse_sales_volume(F.col("sales_volume"), "digits").alias("units"),
        clean_double(F.col("product_price")).alias("price"))
    return elasticities(rows.where((F.col("units") > 0) & _is_price(F.col("price"))))
