"""Streaming jobs: a restart from the checkpoint neither loses nor repeats rows."""

import os
import tempfile

from pyspark.sql import functions as F
from shelfprice.plans.listings import build_transformed_zone, transform_listings
from shelfprice.streaming import listings as listing_stream
from shelfprice.streaming import runner
from tests.compare import diff


def _land(df, landing, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, name))


def _two_landings(spark, table, split_col, order_col):
    """Lands a table as two arrivals (by ``order_col``); returns (landing folder, arrive, both parts)."""
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(base, "landing")
    cut = table.approxQuantile(order_col, [0.5], 0.0)[0]
    first = table.where(F.col(order_col) <= cut)
    second = table.where(F.col(order_col) > cut)
    return base, landing, first, second


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_transform_stream_restart(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_listings.parquet"))
    raw = raw.withColumn("landed_us", F.unix_micros("landed_at"))
    base, landing, first, second = _two_landings(spark, raw, None, "landed_us")
    sink, ckpt = os.path.join(base, "sink"), os.path.join(base, "ckpt")
    _land(first.drop("landed_us"), landing, "part=1")
    listing_stream.transform_stream(spark, landing, sink, ckpt)
    _land(second.drop("landed_us"), landing, "part=2")
    listing_stream.transform_stream(spark, landing, sink, ckpt)
    listing_stream.transform_stream(spark, landing, sink, ckpt)
    cols = listing_stream.TRANSFORMED_OUTPUT
    got = spark.read.parquet(sink).select(*cols)
    want = transform_listings(raw.drop("landed_us"), keep=["run_id"]).select(*cols)
    assert not diff(_rows(got), _rows(want))


def test_title_counts_stream_restart(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "raw_listings.parquet"))
    raw = raw.withColumn("landed_us", F.unix_micros("landed_at"))
    base, landing, first, second = _two_landings(spark, raw, None, "landed_us")
    sink, ckpt = os.path.join(base, "sink"), os.path.join(base, "ckpt")
    _land(first.drop("landed_us"), landing, "part=1")
    listing_stream.title_counts_stream(spark, landing, sink, ckpt)
    _land(second.drop("landed_us"), landing, "part=2")
    listing_stream.title_counts_stream(spark, landing, sink, ckpt)
    got = listing_stream.current_title_counts(spark, sink)
    want = raw.groupBy("product_title").agg(F.count(F.lit(1)).alias("listings"))
    assert not diff(_rows(got), _rows(want))


def test_a_second_call_resumes_the_stream_and_a_zone_is_replaced(spark, data_root):
    folder = os.path.join(tempfile.mkdtemp(prefix="lasting-"), "tables")
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_listings.parquet")).coalesce(1)
    raw.write.parquet(os.path.join(folder, "raw_listings.parquet"))
    for times in (1, 2):
        counts = listing_stream.stream_title_counts(spark, folder)
        assert counts.agg(F.sum("listings")).first()[0] == times * raw.count()
        batches = runner.read_batches(spark, os.path.join(runner.stream_home(
            spark, "stream-title-counts", os.path.join(folder, "raw_listings.parquet")), "updates"), listing_stream.TITLE_COUNTS_SCHEMA)
        assert batches.select("batch_id").distinct().count() == times
        assert build_transformed_zone(spark, folder).count() == times * raw.count()
        raw.write.mode("append").parquet(os.path.join(folder, "raw_listings.parquet"))
