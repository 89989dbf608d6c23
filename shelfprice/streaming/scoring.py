"""Streaming scoring of requests with the saved price model."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfprice.plans.modeling import PriceModel, current_price_model
from shelfprice.plans.scoring import score_decoded
from shelfprice.sources import records as rec
from shelfprice.sources.tables import SCORE_REQUESTS, table_path
from shelfprice.streaming import runner

SCORED_COLUMNS = ["request_id", "position", "endpoint", "scored", "prediction"]


def score_stream(spark: SparkSession, model: PriceModel, source: str, sink: str, checkpoint: str) -> None:
    """Scores each newly arrived request once; retries of a request id are dropped by keyed state.

    The duplicate filter keeps one state entry per request id with no
    watermark, so a retry arriving much later is still recognised. The state
    is partitioned by request id across the cluster's state stores.
    """
    stream = runner.read_stream(spark, source).dropDuplicates(["request_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        scored = score_decoded(model, rec.decode(batch))
        scored.select(*SCORED_COLUMNS).write.mode("overwrite").parquet(
            runner.batch_path(os.path.join(sink, "scored"), batch_id))
        rec.quarantined(batch).write.mode("overwrite").parquet(
            runner.batch_path(os.path.join(sink, "quarantine"), batch_id))
        batch.unpersist()

    runner.run(runner.to_batch_folders(stream, write, checkpoint))


def scored_rows(spark: SparkSession, sink: str) -> DataFrame:
    root = os.path.join(sink, "scored")
    return spark.read.option("basePath", root).parquet(root)


def score_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-record predictions from the streaming scorer after it has read every request."""
    model = current_price_model(spark, folder)
    source = table_path(folder, SCORE_REQUESTS)
    base = runner.stream_home(spark, "stream-score", source)
    sink = os.path.join(base, "sink")
    score_stream(spark, model, source, sink, os.path.join(base, "checkpoint"))
    return scored_rows(spark, sink).select(*SCORED_COLUMNS)
