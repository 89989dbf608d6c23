"""Streaming versions of the listing transform and of running title counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.plans.listings import transform_listings
from shelfprice.sources.tables import RAW_LISTINGS, table_path
from shelfprice.streaming import runner

TRANSFORMED_OUTPUT = ["run_id", "product_title", "product_price", "sales_volume", "discount", "profit",
                      "discount_percentage", "profit_percentage"]
TITLE_COUNTS_SCHEMA = "product_title string, listings bigint"


def transform_stream(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Appends the transformed rows of every newly landed raw file to the transformed zone."""
    stream = runner.read_stream(spark, source)
    runner.run(runner.to_file_sink(transform_listings(stream, keep=["run_id"]), sink, checkpoint))


def title_counts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Keeps listing counts per title; each batch writes the titles it changed."""
    stream = runner.read_stream(spark, source)
    counts = stream.groupBy("product_title").agg(F.count(F.lit(1)).alias("listings"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(runner.batch_path(sink, batch_id))

    runner.run(runner.to_batch_folders(counts, write, checkpoint, output_mode="update"))


def current_title_counts(spark: SparkSession, sink: str) -> DataFrame:
    updates = runner.read_batches(spark, sink, TITLE_COUNTS_SCHEMA)
    return runner.latest_per_key(updates, "product_title")


def stream_transform_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The transformed zone maintained by a stream over the raw zone, read after catching up."""
    source = table_path(folder, RAW_LISTINGS)
    base = runner.stream_home(spark, "stream-transform", source)
    sink = os.path.join(base, "transformed_zone")
    transform_stream(spark, source, sink, os.path.join(base, "checkpoint"))
    return spark.read.parquet(sink).select(*TRANSFORMED_OUTPUT)


def stream_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running listing counts per title after the stream has read the whole raw zone."""
    source = table_path(folder, RAW_LISTINGS)
    base = runner.stream_home(spark, "stream-title-counts", source)
    sink = os.path.join(base, "updates")
    title_counts_stream(spark, source, sink, os.path.join(base, "checkpoint"))
    return current_title_counts(spark, sink)
