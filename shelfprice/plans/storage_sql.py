"""DuckDB SQL stating the results of zone round trips, the catalog and the current-listing table."""

from __future__ import annotations

from shelfprice.plans.listings_sql import PROCESSED_LISTINGS_SQL, TRANSFORMED_COLUMNS_SQL, TRANSFORMED_LISTINGS_SQL

RAW_ZONE_CSV_ROUNDTRIP_SQL = """
SELECT asin, product_title, product_delivery_info, sales_volume, product_original_price, landed_at FROM raw_listings"""

SNAPSHOT_ZONE_ROUNDTRIP_SQL = PROCESSED_LISTINGS_SQL

PUBLISH_PRODUCTS_TABLE_SQL = PROCESSED_LISTINGS_SQL

APPEND_PRODUCTS_BY_POSITION_SQL = f"""
SELECT * FROM ({PROCESSED_LISTINGS_SQL}) UNION ALL SELECT * FROM ({PROCESSED_LISTINGS_SQL})"""

QUERY_TRANSFORMED_VIEW_SQL = f"""
SELECT product_title, product_price, sales_volume, discount_percentage FROM ({TRANSFORMED_LISTINGS_SQL})"""

STREAM_TRANSFORM_LISTINGS_SQL = f"""
SELECT run_id, product_title, product_price, sales_volume, discount, profit, discount_percentage, profit_percentage
FROM (SELECT run_id, {TRANSFORMED_COLUMNS_SQL} FROM raw_listings)"""

STREAM_TITLE_COUNTS_SQL = "SELECT product_title, count(*) AS listings FROM raw_listings GROUP BY product_title"

LATEST_LISTING_SNAPSHOT_SQL = """
SELECT asin, product_title, product_price, product_original_price, run_id, fetched_at, n_seen FROM (
  SELECT *, count(*) OVER (PARTITION BY asin) AS n_seen,
         row_number() OVER (PARTITION BY asin ORDER BY fetched_at DESC, landed_at DESC, search_term ASC NULLS FIRST,
                            product_url ASC NULLS FIRST, product_title ASC NULLS FIRST,
                            product_price ASC NULLS FIRST, product_original_price ASC NULLS FIRST,
                            run_id ASC NULLS FIRST) AS rn
  FROM raw_listings)
WHERE rn = 1"""
