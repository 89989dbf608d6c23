"""The listing zone refreshed run by run, with what each refresh changed for its readers."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfprice.functions.pricing import nan_to_null
from shelfprice.session import run_dir
from shelfprice.sources.tables import ingest_runs, raw_listings
from shelfprice.sources.versions import publish_version, published_versions

_FOLDER = "version"


def _run_of(version: str) -> int:
    return int(re.search(r"run-(-?\d+)-", os.path.basename(version))[1])


def refresh_run_by_run(rows: DataFrame, runs: list[tuple[int, bool]], path: str) -> list[int]:
    """Writes the rows of each run as a version of the zone at ``path`` and publishes those of succeeded runs.

    ``runs`` lists run ids in order with whether the run succeeded. All versions are written in one pass over ``rows``,
    in files of even size, before the first is published. A stop while writing thus leaves
    readers with what they had. Runs that are published already keep their version, so
    another call goes on where a stopped one ended. Returns the run of each published version.
    """
    spark = rows.sparkSession
    done = {_run_of(v) for v in published_versions(spark, path)}
    due = [(run, succeeded) for run, succeeded in runs if run not in done]
    if due:
        token = uuid.uuid4().hex
        name = lambda run: f"run-{run}-{token}"
        # One row per run is broadcast.
        names = F.broadcast(spark.createDataFrame([(run, name(run)) for run, _ in due], f"run_id long, {_FOLDER} string"))
        rows.join(names, "run_id").hint("rebalance", _FOLDER).write.partitionBy(_FOLDER).mode("append").parquet(path)
        held = {r[0] for r in rows.select("run_id").distinct().collect()}
        for run, succeeded in due:
            if succeeded:
                version = os.path.join(path, f"{_FOLDER}={name(run)}")
                if run not in held:
                    rows.limit(0).write.parquet(version)
                publish_version(spark, path, version)
    return [_run_of(v) for v in published_versions(spark, path)]


def version_changes(spark: SparkSession, path: str) -> DataFrame:
    """Per published ``version`` that holds rows: ``listings``, ``products``, ``added``, ``repriced``, and how many products the next one lacks as ``gone``."""
    versions = published_versions(spark, path)
    numbers = spark.createDataFrame([(os.path.basename(v).split("=", 1)[1], i) for i, v in enumerate(versions, 1)], f"{_FOLDER} string, number int")
    # One row per version is broadcast.
    rows = spark.read.option("basePath", path).parquet(*versions).join(F.broadcast(numbers), _FOLDER)
    products = rows.groupBy("number", "asin").agg(F.count(F.lit(1)).alias("n"), F.min(nan_to_null(F.col("product_price"))).alias("price"))
    each = Window.partitionBy("asin").orderBy("number")  # at most one row per version
    beside = products.select("*", F.lag(F.struct("number", "price")).over(each).alias("last"), F.lead("number").over(each).alias("next"))
    stayed = F.coalesce(F.col("last.number") == F.col("number") - 1, F.lit(False))
    return beside.groupBy(F.col("number").alias("version")).agg(
        F.sum("n").alias("listings"), F.count("asin").alias("products"), F.count_if(~stayed).alias("added"),
        F.count_if(stayed & ~F.col("price").eqNullSafe(F.col("last.price"))).alias("repriced"),
        F.count_if(~F.coalesce(F.col("next") == F.col("number") + 1, F.lit(False))).alias("gone"))


def publish_zone_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the listing zone from all runs in the order of their start, and reports what readers see after each."""
    runs = ingest_runs(spark, folder).orderBy("started_at", "run_id").select("run_id", (F.col("status") == "succeeded").alias("ok")).collect()
    order = [(r["run_id"], bool(r["ok"])) for r in runs]
    path = os.path.join(run_dir(spark, "listing-zone"), "zone")
    schema = "run_id long, version int, listings long, products long, added long, removed long, repriced long"
    if not any(ok for _, ok in order):
        return spark.createDataFrame([(run, 0, 0, 0, 0, 0, 0) for run, _ in order], schema)
    refresh_run_by_run(raw_listings(spark, folder), order, path)
    seen = {r["version"]: r.asDict() for r in version_changes(spark, path).collect()}
    out, version = [], 0
    for run, ok in order:
        version += ok
        now = seen.get(version, {})
        changes = (now.get("added", 0), seen.get(version - 1, {}).get("gone", 0), now.get("repriced", 0)) if ok else (0, 0, 0)
        out.append((run, version, now.get("listings", 0), now.get("products", 0), *changes))
    return spark.createDataFrame(out, schema)
