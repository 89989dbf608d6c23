"""Spreading small but expensive inputs over the cluster.

A table stored as one file or row group is scanned by one task. When each of
its rows is costly (a JSON body of tens of kilobytes, a model evaluation),
that task leaves the other cores idle. ``spread`` repartitions such inputs
to the default parallelism; a large input already has at least as many
splits as cores and is returned untouched, so no shuffle is added at scale.

Large tables of small rows have the opposite fault: they compress so well that Spark
joins many rows into one task. ``in_even_parts`` bounds the rows of a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access: keep the input as it is
        return df
    if splits >= target:
        return df
    return df.repartition(target)


ROWS_PER_TASK = 250_000  # a forest of 20 trees keeps about 280 bytes a row in memory


def in_even_parts(df: DataFrame, most_rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Distinct rows dealt over as many partitions as ``most_rows`` need; few rows stay where they are."""
    parts = -(-most_rows // rows_per_task)
    return df.repartition(parts, *df.columns) if parts > df.sparkSession.sparkContext.defaultParallelism else df
