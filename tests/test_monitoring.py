"""Repricing reports on hand-built rows."""

import os
import tempfile

from pyspark.sql import functions as F

from shelfprice.plans.monitoring import price_history_changes
from shelfprice.sources.tables import RAW_LISTINGS_SCHEMA


def test_a_price_change_is_seen_across_a_run_without_a_price(spark):
    """The prices are made up for this test."""
    folder = tempfile.mkdtemp(prefix="price-gap-")
    rows = [("A", run, price, f"2025-01-0{run} 00:00:00") for run, price in enumerate([10.0, None, 12.0, 12.0], 1)]
    given = spark.createDataFrame(rows, "asin string, run_id long, product_price double, at string")
    table = given.select(*[F.col(f.name) if f.name in given.columns else
                           (F.to_timestamp("at") if f.name in ("fetched_at", "landed_at") else F.lit(None).cast(f.dataType)).alias(f.name)
                           for f in RAW_LISTINGS_SCHEMA])
    table.write.parquet(os.path.join(folder, "raw_listings.parquet"))
    found = price_history_changes(spark, folder).collect()
    assert [(r["run_id"], r["previous_price"], r["product_price"]) for r in found] == [(3, 10.0, 12.0)]
