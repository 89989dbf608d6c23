"""A zone refreshed run by run, also after a stop."""

import pytest
from pyspark.sql import functions as F

from shelfprice.plans import zone_history
from shelfprice.plans.zone_history import refresh_run_by_run, version_changes
from shelfprice.sources.zones import read_snapshot


def test_refresh_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    """The rows are made up for this test."""
    rows = spark.createDataFrame([(1, "A", 1.0), (1, "A", 1.0), (1, "B", float("nan")), (2, "C", 5.0), (4, "A", 1.0), (4, "B", None), (5, "A", 2.0), (9, "X", 1.0)],
                                 "run_id long, asin string, product_price double")
    runs, path = [(1, True), (2, False), (3, True), (4, True), (5, True)], str(tmp_path / "zone")
    broken = rows.withColumn("asin", F.when(F.col("run_id") == 5, F.raise_error(F.lit("stopped"))).otherwise(F.col("asin")))
    with pytest.raises(Exception, match="stopped"):
        refresh_run_by_run(broken, runs, path)
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, path)

    publish, calls = zone_history.publish_version, []

    def stop_at_third(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return publish(*args)

    monkeypatch.setattr(zone_history, "publish_version", stop_at_third)
    with pytest.raises(RuntimeError):
        refresh_run_by_run(rows, runs, path)
    assert read_snapshot(spark, path).count() == 0 and read_snapshot(spark, path, version=1).count() == 3
    monkeypatch.setattr(zone_history, "publish_version", publish)
    assert refresh_run_by_run(rows, runs, path) == refresh_run_by_run(rows, runs, path) == [1, 3, 4, 5]
    assert [read_snapshot(spark, path, version=n).count() for n in (1, 2, 3, 4)] == [3, 0, 2, 1]
    found = {r.version: tuple(r)[1:] for r in version_changes(spark, path).collect()}
    assert found == {1: (3, 2, 2, 0, 2), 3: (2, 2, 2, 0, 1), 4: (1, 1, 0, 1, 1)}
