"""Starting streams and reading their sinks back."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfprice.session import file_status, job_home, path_exists


def stream_home(spark: SparkSession, job: str, path: str) -> str:
    """The lasting folder of a stream's checkpoint and sink, so that the next call resumes it.

    A folder that gets more files stays the same input. A single file that was
    replaced is a new one, because the file source never reads a name twice.
    """
    home, status = job_home(spark, job, path), file_status(spark, path)
    return home if status.isDirectory() else f"{home}-{status.getModificationTime()}-{status.getLen()}"


def read_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, with the schema taken from the files' footers.

    A path naming a single file streams its folder filtered to that file name,
    since the file source watches folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_status(spark, path).isFile():
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def to_file_sink(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def to_batch_folders(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str,
                     output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All per-batch folders under ``root`` with their ``batch_id``; empty when none exist yet."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.option("basePath", root).parquet(root)


def latest_per_key(updates: DataFrame, key: str) -> DataFrame:
    """For update-mode output: each key's row from its highest batch id."""
    return updates.groupBy(key).agg(F.max_by(F.struct(*[c for c in updates.columns if c not in (key, "batch_id")]),
                                             F.col("batch_id")).alias("v")).select(key, "v.*")


def run(query: StreamingQuery) -> None:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
