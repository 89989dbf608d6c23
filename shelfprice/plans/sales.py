"""Monthly sales of the listed products, per title and over all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfprice.functions.casting import clean_double
from shelfprice.functions.sales import parse_sales_volume
from shelfprice.sources.tables import raw_listings


def monthly_sales(listings: DataFrame) -> DataFrame:
    """Products, units, revenue and the units of the month before, per month and title and per month alone.

    ``listings`` has ``month``, ``asin``, ``product_title``, ``units`` and ``price``. Each product
    counts once per row of the report, with its most units and lowest price there. One set of grouped rows feeds
    both levels, since the largest of a product's largest units is its largest overall.
    """
    once = [F.max("units").alias("units"), F.min("price").alias("price")]
    per_title = listings.groupBy("month", "product_title", "asin").agg(*once)
    levels = F.explode(F.array(F.lit("title"), F.lit("all"))).alias("level")
    title = F.when(F.col("level") == "title", F.col("product_title")).alias("product_title")
    products = per_title.select("*", levels).select("month", "level", title, "asin", "units", "price")
    products = products.groupBy("month", "level", "product_title", "asin").agg(*once)
    totals = products.groupBy("month", "level", "product_title").agg(
        F.count(F.lit(1)).alias("products"), F.sum(F.col("units").cast("long")).alias("units"), F.sum(F.col("units") * F.col("price")).alias("revenue"))
    # At most one row per month stands in a window.
    before = F.lag(F.struct("month", "units")).over(Window.partitionBy("level", "product_title").orderBy("month"))
    return totals.withColumn("before", before).select(
        "month", "level", "product_title", "products", "units", "revenue",
        F.when(F.col("before.month") == F.add_months("month", -1), F.col("before.units")).alias("units_before"))


def monthly_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per calendar month (UTC) and title over the raw listings."""
    return monthly_sales(raw_listings(spark, folder).select(
        F.trunc(F.to_utc_timestamp("fetched_at", F.current_timezone()), "month").alias("month"), "asin", "product_title",
        parse_sales_volume(F.col("sales_volume"), "digits").alias("units"), clean_double(F.col("product_price")).alias("price")))
