"""Zone round trips, catalog publishing and the current-listing table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators.upsert import CurrentTable
from shelfprice.plans.listings import prepare_features, transform_listings
from shelfprice.session import run_dir
from shelfprice.sources import catalog
from shelfprice.sources.tables import RAW_LISTINGS, raw_listings, table_path
from shelfprice.sources.zones import list_files, read_csv, read_snapshot, write_csv, write_snapshot

DATABASE = "listings"
PRODUCTS_TABLE = f"{DATABASE}.products"


def raw_zone_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the raw zone as headed CSV and reads it back with the declared schema."""
    raw = raw_listings(spark, folder)
    path = os.path.join(run_dir(spark, "raw-csv"), "raw_zone")
    write_csv(raw, path)
    back = read_csv(spark, path, schema=raw.schema)
    return back.select("asin", "product_title", "product_delivery_info", "sales_volume", "product_original_price",
                       "landed_at")


def snapshot_zone_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the processed zone as a Parquet snapshot (twice, replacing) and reads it back."""
    processed, _ = prepare_features(transform_listings(raw_listings(spark, folder)))
    path = os.path.join(run_dir(spark, "processed"), "processed_zone")
    write_snapshot(processed, path)
    write_snapshot(processed, path)
    return read_snapshot(spark, path)


def _ensure_database(spark: SparkSession) -> None:
    """Creates the database, at a fresh folder under the shared folder, when the catalog lacks it."""
    if not spark.catalog.databaseExists(DATABASE):
        catalog.create_database(spark, DATABASE, os.path.join(run_dir(spark, "catalog"), f"{DATABASE}.db"))


def publish(processed: DataFrame, transformed: DataFrame, table: str = PRODUCTS_TABLE) -> DataFrame:
    """Creates the database and table if absent, loads by name replacing old rows, registers the view."""
    spark = processed.sparkSession
    _ensure_database(spark)
    catalog.create_table(spark, table, processed.schema)
    catalog.insert_into(processed, table, by_name=True, overwrite=True)
    transformed.createOrReplaceTempView("products")
    return spark.table(table)


def publish_products_table(spark: SparkSession, folder: str) -> DataFrame:
    """The products catalog table after loading the processed listings by column name."""
    base = run_dir(spark, "publish")
    transformed_path = os.path.join(base, "transformed_zone")
    write_snapshot(transform_listings(raw_listings(spark, folder)), transformed_path)
    transformed = read_snapshot(spark, transformed_path)
    processed, _ = prepare_features(transformed)
    return publish(processed, transformed)


def append_products_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """A fresh products table after two positional appends of the processed listings."""
    processed, _ = prepare_features(transform_listings(raw_listings(spark, folder)))
    _ensure_database(spark)
    table = f"{DATABASE}.products_appended_{uuid.uuid4().hex[:8]}"
    catalog.create_table(spark, table, processed.schema)
    for _ in range(2):
        catalog.insert_into(processed, table, by_name=False, overwrite=False)
    return spark.table(table)


def query_transformed_view(spark: SparkSession, folder: str) -> DataFrame:
    """SQL over a temporary view of the transformed zone."""
    path = os.path.join(run_dir(spark, "transformed"), "transformed_zone")
    write_snapshot(transform_listings(raw_listings(spark, folder)), path)
    rows = catalog.query_view(read_snapshot(spark, path), "products", "SELECT * FROM products")
    return rows.select("product_title", "product_price", "sales_volume", "discount_percentage")


def list_raw_zone_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of the raw listing zone with size and modification time."""
    return list_files(spark, table_path(folder, RAW_LISTINGS))


SNAPSHOT_COLUMNS = ["asin", "product_title", "product_price", "product_original_price", "run_id", "fetched_at",
                    "search_term", "product_url", "landed_at"]


def latest_listing_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current listing per product id: all runs upserted, then the last run re-applied (a no-op)."""
    raw = raw_listings(spark, folder).select(*SNAPSHOT_COLUMNS)
    table = CurrentTable(spark, os.path.join(run_dir(spark, "current-listings"), "table"))
    table.upsert(raw)
    last_run = raw.agg(F.max("run_id")).first()[0]
    final = table.upsert(raw.where(F.col("run_id") == last_run))
    return final.select("asin", "product_title", "product_price", "product_original_price", "run_id", "fetched_at",
                        "n_seen")
