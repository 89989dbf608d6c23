"""Profiles of the raw listing zone: shapes, domains, keys and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators import profiling as prof
from shelfprice.operators import sketches
from shelfprice.plans.listings import processed_listings
from shelfprice.sources.tables import raw_listings

NUMERIC_RAW = ["offers_count", "product_num_ratings", "product_original_price", "product_price",
               "product_star_rating"]
RAW_FLAGS = ["climate_pledge", "is_editors_choice", "is_best_seller", "is_prime"]


def describe_listing_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric raw column."""
    return prof.describe_columns(raw_listings(spark, folder), NUMERIC_RAW)


def flag_value_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per value (1, 0 or NULL) of each raw flag."""
    return prof.value_domains(raw_listings(spark, folder), RAW_FLAGS)


def title_distinct_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct titles, NULL counted as one value."""
    raw = raw_listings(spark, folder)
    return raw.agg(prof.distinct_count_with_null(F.col("product_title")).cast("bigint").alias("titles"))


def asin_uniqueness_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct product ids and their ratio: is asin a key?"""
    ratio = prof.uniqueness_ratio(raw_listings(spark, folder), "asin")
    return ratio.select("rows", F.col("distinct").alias("distinct_asin"), "ratio")


def title_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per title ranked most frequent first."""
    raw = raw_listings(spark, folder)
    counts = raw.groupBy("product_title").agg(F.count(F.lit(1)).alias("listings"))
    return prof.ranked_counts(counts, "product_title", "listings")


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type and NULL count of every raw column, in one pass."""
    return prof.null_profile(raw_listings(spark, folder))


def duplicate_row_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical rows and surplus rows, raw and processed."""
    raw = prof.duplicate_groups(raw_listings(spark, folder)).select(F.lit("raw").alias("dataset"), "*")
    processed = prof.duplicate_groups(processed_listings(spark, folder)).select(
        F.lit("processed").alias("dataset"), "*")
    return raw.unionByName(processed)


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each identical raw row (all 20 columns)."""
    distinct = raw_listings(spark, folder).dropDuplicates()
    return distinct.select("asin", "product_title", "product_price", "search_term", "run_id", "fetched_at",
                           "landed_at")


def preview_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The first five raw rows by fetch time, asin, search term and landing time."""
    raw = raw_listings(spark, folder)
    first = raw.orderBy("fetched_at", "asin", "search_term", "landed_at").limit(5)
    return first.select("asin", "product_title", "product_price", "search_term", "fetched_at", "landed_at")


def approx_distinct_asins(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and HyperLogLog distinct products per run."""
    return sketches.approx_distinct(raw_listings(spark, folder), "run_id", "asin")


def approx_title_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Titles holding at least 1% of rows, from a bounded sketch."""
    raw = raw_listings(spark, folder).select("product_title")
    hitters = sketches.heavy_hitters(raw, "product_title", min_share=0.01, error_share=0.0005)
    return hitters.select(F.col("item").alias("product_title"), F.col("est").alias("est_listings"))
