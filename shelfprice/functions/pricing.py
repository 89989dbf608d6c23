"""Discount and profit of a listing from its list price and current price.

With ``o`` the original (list) price and ``p`` the current price:

* discount = o - p when positive, else 0
* profit = p - o when positive, else 0 (no cost is involved)
* discount_percentage = discount as a share of the list price, NULL when o = 0
* profit_percentage = profit as a share of the current price

Any NULL operand gives 0 for all four. Each metric is rounded half up to two
decimals and narrowed to float, the type the products table stores.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_COLUMNS = ("discount", "profit", "discount_percentage", "profit_percentage")


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; NULL and ordinary values pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def discount(o: Column, p: Column) -> Column:
    return F.when(o - p > 0, o - p).otherwise(F.lit(0.0))


def profit(o: Column, p: Column) -> Column:
    return F.when(p - o > 0, p - o).otherwise(F.lit(0.0))


def discount_percentage(o: Column, p: Column) -> Column:
    return F.when(o - p > 0, F.try_divide(o - p, o) * 100).otherwise(F.lit(0.0))


def profit_percentage(o: Column, p: Column) -> Column:
    return F.when(p - o > 0, F.try_divide(p - o, p) * 100).otherwise(F.lit(0.0))


def round_to_float(c: Column, scale: int = 2) -> Column:
    """Round half up to ``scale`` decimals, then store as float."""
    return F.round(c, scale).cast("float")


def price_metrics(o: Column, p: Column, scale: int = 2) -> list[Column]:
    """The four rounded metrics as named columns, in table order."""
    return [
        round_to_float(discount(o, p), scale).alias("discount"),
        round_to_float(profit(o, p), scale).alias("profit"),
        round_to_float(discount_percentage(o, p), scale).alias("discount_percentage"),
        round_to_float(profit_percentage(o, p), scale).alias("profit_percentage"),
    ]
