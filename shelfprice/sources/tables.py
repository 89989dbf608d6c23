"""Access to the input tables by folder.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder the
caller passes. Reading goes through ``spark.read.parquet`` so that filters and
column selections reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_LISTINGS = "raw_listings"
SEARCH_RESPONSES = "search_responses"
SEARCH_TERMS = "search_terms"
INGEST_RUNS = "ingest_runs"
SCORE_REQUESTS = "score_requests"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


# The raw listing zone as the cleaning jobs expect it.
RAW_LISTINGS_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("climate_pledge", T.BooleanType()),
    T.StructField("is_editors_choice", T.BooleanType()),
    T.StructField("is_best_seller", T.BooleanType()),
    T.StructField("is_prime", T.BooleanType()),
    T.StructField("offers_count", T.IntegerType()),
    T.StructField("product_delivery_info", T.StringType()),
    T.StructField("product_num_ratings", T.DoubleType()),
    T.StructField("product_original_price", T.DoubleType()),
    T.StructField("product_photo", T.StringType()),
    T.StructField("product_price", T.DoubleType()),
    T.StructField("product_star_rating", T.DoubleType()),
    T.StructField("product_stock_message", T.StringType()),
    T.StructField("product_title", T.StringType()),
    T.StructField("product_url", T.StringType()),
    T.StructField("sales_volume", T.StringType()),
    T.StructField("search_term", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])


def raw_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw listing zone read with its declared schema (no inference, no footer merge)."""
    return spark.read.schema(RAW_LISTINGS_SCHEMA).parquet(table_path(folder, RAW_LISTINGS))


def search_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SEARCH_RESPONSES)


def search_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SEARCH_TERMS)


def ingest_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INGEST_RUNS)


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCORE_REQUESTS)
