"""Streaming ingest: landed responses to raw listing rows plus a quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfprice.sources import responses as resp
from shelfprice.sources.tables import SEARCH_RESPONSES, table_path
from shelfprice.streaming import runner

QUARANTINE_SCHEMA = "response_id bigint, run_id bigint, term string, status int, reason string"


def ingest_stream(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Each micro-batch of responses writes its listing rows and its quarantine under its batch id.

    Lateness never drops a response: the job has no watermark and keeps no
    state, it simply processes every response file when it lands.
    """
    stream = runner.read_stream(spark, source)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        resp.listing_rows(batch).write.mode("overwrite").parquet(
            runner.batch_path(os.path.join(sink, "rows"), batch_id))
        resp.quarantined(batch).write.mode("overwrite").parquet(
            runner.batch_path(os.path.join(sink, "quarantine"), batch_id))
        batch.unpersist()

    runner.run(runner.to_batch_folders(stream, write, checkpoint))


def ingested_rows(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.option("basePath", os.path.join(sink, "rows")).parquet(os.path.join(sink, "rows"))


def quarantine_rows(spark: SparkSession, sink: str) -> DataFrame:
    return runner.read_batches(spark, os.path.join(sink, "quarantine"), QUARANTINE_SCHEMA)


def stream_ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listing rows produced by the streaming ingest after it has read every response."""
    source = table_path(folder, SEARCH_RESPONSES)
    base = runner.stream_home(spark, "stream-ingest", source)
    sink = os.path.join(base, "sink")
    ingest_stream(spark, source, sink, os.path.join(base, "checkpoint"))
    return ingested_rows(spark, sink).select("response_id", "position", "asin", "product_title", "product_price")
