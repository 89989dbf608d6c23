"""Monitoring reports over the raw zone: repricing and price bands per title bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfprice.functions.pricing import nan_to_null
from shelfprice.operators.encoding import OTHERS
from shelfprice.operators.quantiles import grouped_exact_quantiles
from shelfprice.plans.listings import VOCABULARY_SIZE
from shelfprice.session import shared_dir
from shelfprice.sources.tables import raw_listings


def price_history_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, each run whose price differs from the product's last known price.

    A run's price is that of its latest fetch of the product (ties by later
    landing, then smaller search term, URL and price). Rows are first reduced to one
    per (product, run) with a map-side combined ``min_by``, so the window that
    follows sorts at most one row per run for each product, however many
    search hits a popular product has.
    """
    raw = raw_listings(spark, folder)
    order = F.struct((-F.unix_micros("fetched_at")).alias("f"), (-F.unix_micros("landed_at")).alias("l"),
                     F.col("search_term").alias("s"), F.col("product_url").alias("u"),
                     nan_to_null(F.col("product_price")).alias("p"))
    per_run = raw.groupBy("asin", "run_id").agg(
        F.min_by(F.struct("fetched_at", nan_to_null(F.col("product_price")).alias("price")), order).alias("w"))
    runs = per_run.select("asin", "run_id", F.col("w.fetched_at").alias("fetched_at"), F.col("w.price").alias("price"))
    earlier = Window.partitionBy("asin").orderBy("fetched_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last("price", ignorenulls=True).over(earlier)
    with_previous = runs.withColumn("previous_price", previous)
    changed = with_previous.where(F.col("price").isNotNull() & F.col("previous_price").isNotNull()
                                  & (F.col("price") != F.col("previous_price")))
    return changed.select("asin", "run_id", "fetched_at", F.col("price").alias("product_price"), "previous_price",
                          (F.col("price") - F.col("previous_price")).alias("price_change"))


def title_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Listings and exact price quartiles for each of the 15 most listed titles and 'others'.

    Quartiles come from ``grouped_exact_quantiles``, which counts prices in
    ranges, so the large 'others' bucket never has all its distinct prices
    merged in one task.
    """
    raw = raw_listings(spark, folder).select("product_title", nan_to_null(F.col("product_price")).alias("price"))
    top = (raw.where(F.col("product_title").isNotNull() & (F.col("product_title") != OTHERS))
           .groupBy("product_title").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("product_title").asc()).limit(VOCABULARY_SIZE)
           .select(F.col("product_title").alias("top_title")))
    # At most VOCABULARY_SIZE rows are broadcast.
    joined = raw.join(F.broadcast(top), raw["product_title"] == top["top_title"], "left")
    bucketed = joined.select(F.coalesce(F.col("top_title"), F.lit(OTHERS)).alias("bucket"), "price")
    bucketed = _checkpointed(bucketed)
    counts = bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("listings"), F.count("price").alias("priced"))
    quartiles = grouped_exact_quantiles(bucketed, "bucket", "price", [0.25, 0.5, 0.75])
    values = spark.createDataFrame(
        [(g, quartiles[(g, 0.25)], quartiles[(g, 0.5)], quartiles[(g, 0.75)]) for g in {k[0] for k in quartiles}],
        "bucket string, p25 double, median double, p75 double")
    return counts.join(values, "bucket", "left").select("bucket", "listings", "priced", "p25", "median", "p75")


def _checkpointed(df: DataFrame) -> DataFrame:
    """The bucketed prices written once to the shared checkpoint folder, read by the passes that follow."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
