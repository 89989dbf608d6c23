"""Exact medians and quantiles without gathering a column's distinct values.

Spark's ``median`` merges one counter per distinct value of the whole column
in a single final task. Here the counters are spread over ranges of values.
One sum per range tells which range holds a wanted rank, and only the values
at those ranks reach the driver. NULL and NaN are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.session import shared_dir


def _value(col: str):
    v = F.col(col).cast("double")
    return F.when(~F.isnan(v), v)


def _interpolate(position: float, a: float, b: float) -> float:
    lower, higher = math.floor(position), math.ceil(position)
    if lower == higher or a == b:
        return a
    return (higher - position) * a + (position - lower) * b


def _quantiles(values: DataFrame, quantiles: list[float]) -> dict[tuple, float | None]:
    """Quantiles of ``v`` per value of ``g``, keyed by group and quantile."""
    spark = values.sparkSession
    shared_dir(spark)
    # The checkpoint pins each value's range, so summing and picking see the same ranges.
    counts = (values.groupBy("g", "v").agg(F.count("v").alias("n")).repartitionByRange("g", "v")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    ranges: dict = {}
    for row in counts.groupBy("g", "part").agg(F.sum("n").alias("n")).collect():
        ranges.setdefault(row["g"], []).append((row["part"], row["n"]))
    totals = {g: sum(n for _, n in parts) for g, parts in ranges.items()}
    wanted = []
    for g, parts in ranges.items():
        positions = [(totals[g] - 1) * q for q in quantiles] if totals[g] else []
        ranks, before = {r for p in positions for r in (math.floor(p), math.ceil(p))}, 0
        for part, n in sorted(parts):
            wanted += [(g, part, r - before, r) for r in ranks if before <= r < before + n]
            before += n
    if not wanted:
        return {(g, q): None for g in ranges for q in quantiles}
    places = spark.createDataFrame(wanted, f"of {values.schema['g'].dataType.simpleString()}, within int, at long, rank long")
    here = F.col("g").eqNullSafe(F.col("of")) & (F.col("part") == F.col("within"))
    ends = F.sum("n").over(Window.partitionBy("g", "part").orderBy("v"))
    # At most two places per group and quantile are broadcast.
    found = (counts.join(F.broadcast(places), here, "left_semi").withColumn("end", ends)
             .join(F.broadcast(places), here & (F.col("at") < F.col("end")) & (F.col("at") >= F.col("end") - F.col("n"))))
    at = {(r["g"], r["rank"]): r["v"] for r in found.select("g", "rank", "v").collect()}
    return {(g, q): _interpolate(p, at[g, math.floor(p)], at[g, math.ceil(p)]) if totals[g] else None
            for g in ranges for q in quantiles for p in [(totals[g] - 1) * q]}


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Median of each column: the middle value, or Spark's interpolation of the two middle values."""
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("g"), _value(c).alias("v")) for c in columns])))
    found = _quantiles(values, [0.5])
    return {c: found.get((c, 0.5)) for c in columns}


def grouped_exact_quantiles(df: DataFrame, group: str, column: str,
                            quantiles: list[float]) -> dict[tuple, float | None]:
    """Exact quantiles of ``column`` per value of ``group``, as Spark's ``percentile`` computes them.

    The groups must be few, since their results are collected.
    """
    return _quantiles(df.select(F.col(group).alias("g"), _value(column).alias("v")), quantiles)
