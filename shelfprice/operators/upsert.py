"""Keyed upsert of listing rows into a current table, one row per key.

The winner of a key is the row with the latest ``fetched_at``, ties broken by
later ``landed_at``, then smaller ``search_term``, then smaller
``product_url`` (then the remaining values, so the choice is total). Picking
the winner is ``min_by`` over an ordering struct, which Spark aggregates
partially on the map side: a key holding a large share of the rows costs one
small partial state per task, not one giant group. The table keeps one part
per batch with that batch's winners, so applying a batch again replaces its
part: rows that landed late are taken in, and nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.session import path_exists

TIE_BREAK = ["fetched_at", "landed_at", "search_term", "product_url"]


def winner_order(columns: list[str]) -> Column:
    """Ascending struct: latest fetch and landing first, then smaller texts, then the rest."""
    rest = [c for c in columns if c not in TIE_BREAK]
    return F.struct(
        (-F.unix_micros(F.col("fetched_at"))).alias("f"),
        (-F.unix_micros(F.col("landed_at"))).alias("l"),
        F.col("search_term").alias("s"),
        F.col("product_url").alias("u"),
        *[F.col(c).alias(f"r{i}") for i, c in enumerate(rest)],
    )


def latest_by_key(rows: DataFrame, *keys: str, count_col: str = "n_seen") -> DataFrame:
    """One row per key (``asin`` unless given): the winning row's columns and how many rows the key had."""
    keys = keys or ("asin",)
    columns = [c for c in rows.columns if c != count_col]
    weight = F.col(count_col) if count_col in rows.columns else F.lit(1).cast("bigint")
    value_cols = [c for c in columns if c not in keys]
    grouped = rows.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in value_cols]), winner_order(columns)).alias("w"),
        F.sum(weight).alias(count_col),
    )
    return grouped.select(*[F.col(c) if c in keys else F.col("w").getField(c).alias(c) for c in columns], count_col)


class CurrentTable:
    """Current rows by key, kept as one part per batch under ``path``."""

    def __init__(self, spark: SparkSession, path: str, key: str = "asin", batch_col: str = "run_id"):
        self.spark, self.path, self.key, self.batch_col = spark, path, key, batch_col

    def read(self) -> DataFrame | None:
        """The winners over all parts; None before the first upsert."""
        if not path_exists(self.spark, self.path):
            return None
        return latest_by_key(self.spark.read.parquet(self.path).drop("part"), self.key)

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Replaces the parts of all batches in ``batch``, which holds every row of each; returns the new table.

        Fails, with the table as it was, if a batch lacks keys that its part already has.
        """
        winners = latest_by_key(batch, self.key, self.batch_col).withColumn("part", F.col(self.batch_col))
        if path_exists(self.spark, self.path):
            held = self.spark.read.parquet(self.path).select("part", self.key).join(winners.select("part").distinct(), "part", "left_semi")
            if lost := held.join(winners.select("part", self.key), ["part", self.key], "left_anti").head(1):
                raise ValueError(f"batch {lost[0]['part']} lacks rows it had before, such as {self.key} {lost[0][self.key]}")
        # Each part gets a few files of even size, however many tasks hold its rows.
        (winners.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part")
         .parquet(self.path))
        return self.read()
