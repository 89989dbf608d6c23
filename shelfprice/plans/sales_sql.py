"""DuckDB SQL stating the results of the sales reports."""

from __future__ import annotations

from shelfprice.plans.listings_sql import SALES_DIGITS, nan_null

MONTHLY_SALES_REPORT_SQL = f"""
WITH listings AS (
  SELECT CAST(date_trunc('month', fetched_at AT TIME ZONE 'UTC') AS DATE) AS month, asin, product_title,
         {SALES_DIGITS} AS units, {nan_null('product_price')} AS price FROM raw_listings),
once AS (
  SELECT month, 'title' AS level, product_title, asin, max(units) AS units, min(price) AS price FROM listings GROUP BY ALL
  UNION ALL
  SELECT month, 'all', NULL, asin, max(units), min(price) FROM listings GROUP BY ALL),
totals AS (
  SELECT month, level, product_title, count(*) AS products, CAST(sum(units) AS BIGINT) AS units, sum(units * price) AS revenue
  FROM once GROUP BY ALL)
SELECT t.*, b.units AS units_before
FROM totals t LEFT JOIN totals b ON b.level = t.level AND b.product_title IS NOT DISTINCT FROM t.product_title
                                AND b.month = t.month - INTERVAL 1 MONTH"""
