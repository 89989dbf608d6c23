"""Global row numbers without funnelling rows through one task.

A window with an ORDER BY and no PARTITION BY sorts every row in a single
task. Here rows are range-partitioned by the ordering instead, each range is
numbered locally, and each range adds the number of rows in the ranges before
it. Only one count per range reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.session import shared_dir

PART = "__range"


def row_number_global(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1..n following ``order`` (which should be a total order)."""
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn(PART, F.spark_partition_id())
    # The checkpoint pins each row's range, so counting and numbering see the same ranges.
    ranged = ranged.checkpoint(eager=True)
    sizes = {r[PART]: r["n"] for r in ranged.groupBy(PART).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = {}, 0
    for part in sorted(sizes):
        offsets[part] = running
        running += sizes[part]
    offset = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]) if offsets else None
    local = F.row_number().over(Window.partitionBy(PART).orderBy(*order))
    value = local if offset is None else offset[F.col(PART)] + local
    return ranged.withColumn(name, value.cast("int")).drop(PART)
