"""Approximate distinct counts and heavy hitters with bounded memory, from Spark's own sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, column: str, rsd: float = 0.01) -> DataFrame:
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(column, rsd).alias("approx_products"),
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01, error_share: float = 0.0005) -> DataFrame:
    """``item`` and ``est`` for values held by at least ``min_share`` of rows, in one pass over ``df``.

    An estimate is off by at most ``error_share`` of the rows. Values are
    reported from three quarters of ``min_share``, which keeps every value
    above ``min_share`` and drops every one below half of it. NULL is not a value.
    """
    reported = 0.75 * min_share
    tracked = int(8 / error_share)  # the sketch errs by at most 3.5 / (its size, which may be half of this)
    values = df.select(F.col(column).alias("item"))
    top = f"approx_top_k(item, {int(2 / min_share)}, {tracked}) FILTER (WHERE item IS NOT NULL)"
    found = values.agg(F.expr(top).alias("top"), F.count(F.lit(1)).alias("rows"))
    items = found.select("rows", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.lit(reported) * F.col("rows")).select("t.item", F.col("t.count").alias("est"))
