"""Zones, models and the current table while a job stops half way."""

import os

import pytest
from pyspark.sql import functions as F

from shelfprice.operators.upsert import CurrentTable
from shelfprice.plans import modeling
from shelfprice.sources.zones import read_snapshot, write_snapshot


def test_a_stopped_write_leaves_the_zone_before(spark, tmp_path):
    path = str(tmp_path / "zone")
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, path)
    write_snapshot(spark.range(3), path)
    reader = read_snapshot(spark, path)
    broken = spark.range(100).repartition(4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_snapshot(broken, path)
    assert read_snapshot(spark, path).count() == 3
    write_snapshot(spark.range(5), path)
    assert (read_snapshot(spark, path).count(), reader.count(), read_snapshot(spark, path, version=1).count()) == (5, 3, 3)


def test_a_half_saved_model_is_not_loaded(spark, sf001, monkeypatch):
    model, _, path = modeling.saved_linear_model(spark, sf001)
    held = os.listdir(path)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(modeling, "save_feature_state", stop)
    with pytest.raises(RuntimeError):
        modeling.save_model(model, path)
    assert len(os.listdir(path)) > len(held)
    loaded = modeling.linear_price_model(spark, sf001)
    assert loaded.pipeline.stages[-1].coefficients == model.pipeline.stages[-1].coefficients


def test_a_batch_that_lost_rows_is_refused(spark, tmp_path):
    """The rows are made up for this test."""
    rows = [(k, run, f"2025-01-0{run} 00:00:00", "t", "u") for run in (1, 2) for k in "ABC"]
    df = spark.createDataFrame(rows, "asin string, run_id long, at string, search_term string, product_url string").select(
        "*", F.to_timestamp("at").alias("fetched_at"), F.to_timestamp("at").alias("landed_at"))
    table = CurrentTable(spark, str(tmp_path / "current"))
    table.upsert(df)
    with pytest.raises(ValueError, match="batch 1 lacks rows"):
        table.upsert(df.where("run_id = 1 and asin = 'A'"))
    late = df.where("run_id = 1").union(df.where("run_id = 1 and asin = 'A'").withColumn("asin", F.lit("D")))
    assert sorted((r.asin, r.run_id) for r in table.upsert(late).collect()) == [("A", 2), ("B", 2), ("C", 2), ("D", 1)]
