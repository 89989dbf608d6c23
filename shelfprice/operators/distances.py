"""Largest distance between the distributions of two sets of values, for many sets at once.

The distance of two distributions is the largest difference between their shares of
values up to any point. Equal values are counted first. The counts are then dealt
out by ranges of values and summed up within each range, and every range adds what
the ranges before it hold, so no task ever sorts all values of a feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.session import shared_dir


def distribution_distances(known: DataFrame, seen: DataFrame, by: str) -> DataFrame:
    """``feature``, ``by`` and ``distance`` for every feature and group of ``seen`` with values on both sides.

    ``known`` has ``feature``, ``value`` and how many rows hold it as ``n``; ``seen`` has a
    group column ``by`` too. Rows without a value are left out.
    """
    shared_dir(known.sparkSession)
    both = known.select("feature", F.lit(None).cast(seen.schema[by].dataType).alias("group"), F.lit(True).alias("known"), "value", "n").unionByName(
        seen.select("feature", F.col(by).alias("group"), F.lit(False).alias("known"), "value", "n"))
    counts = both.where("value is not null").groupBy("feature", "group", "known", "value").agg(F.sum("n").alias("n"))
    # The checkpoint pins each row's range.
    ranged = (counts.withColumn("k", F.when(F.col("known"), F.col("n")).otherwise(0)).repartitionByRange("feature", "value")
              .withColumn("range", F.spark_partition_id()).checkpoint())

    def held_before(of: str, keys: list[str], name: str) -> DataFrame:
        """What the ranges before each one hold and what all of them hold; one row per range and key."""
        sums = ranged.where("not known" if "group" in keys else "true").groupBy(*keys, "range").agg(F.sum(of).alias("part"))
        every = Window.partitionBy(*keys)
        return sums.select(*keys, "range", (F.sum("part").over(every.orderBy("range")) - F.col("part")).alias(f"{name}_before"),
                           F.sum("part").over(every).alias(f"{name}_all"))

    here = Window.partitionBy("range", "feature")
    placed = ranged.select("*", F.sum("k").over(here.orderBy("value")).alias("k_upto"), F.sum("k").over(Window.partitionBy("range", "feature", "value")).alias("k_at"))
    placed = placed.where("not known").withColumn("n_upto", F.sum("n").over(Window.partitionBy("range", "feature", "group").orderBy("value")))
    placed = placed.join(held_before("k", ["feature"], "k"), ["feature", "range"]).join(held_before("n", ["feature", "group"], "n"), ["feature", "group", "range"])
    share = lambda name, less: (F.col(f"{name}_before") + F.col(f"{name}_upto") - less) / F.col(f"{name}_all")
    # Between two values of the group only the known share moves, so it is farthest at or right before one of them.
    apart = F.greatest(F.abs(share("k", F.lit(0)) - share("n", F.lit(0))), F.abs(share("k", F.col("k_at")) - share("n", F.col("n"))))
    return placed.where("k_all > 0").groupBy("feature", F.col("group").alias(by)).agg(F.max(apart).alias("distance"))
