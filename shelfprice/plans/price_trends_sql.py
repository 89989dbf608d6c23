"""DuckDB SQL stating the results of the price trend reports."""

from __future__ import annotations

from shelfprice.plans.listings_sql import SALES_DIGITS, nan_null

PRICE_ELASTICITY_SQL = f"""
WITH listings AS (
  SELECT product_title, asin, run_id, {SALES_DIGITS} AS units, {nan_null('product_price')} AS price FROM raw_listings),
seen AS (
  SELECT DISTINCT 'title' AS level, product_title, asin, run_id, units, price FROM listings
  WHERE units > 0 AND price > 0 AND NOT isinf(price)
  UNION ALL
  SELECT DISTINCT 'all', NULL, asin, run_id, units, price FROM listings WHERE units > 0 AND price > 0 AND NOT isinf(price)),
centred AS (
  SELECT level, product_title, asin, ln(price) - avg(ln(price)) OVER same AS x, ln(units) - avg(ln(units)) OVER same AS y,
         min(price) OVER same < max(price) OVER same AS moved, count(*) OVER same AS n
  FROM seen WINDOW same AS (PARTITION BY level, product_title, asin)),
slopes AS (
  SELECT level, product_title, count(DISTINCT asin) AS products, count(*) AS observations,
         CASE WHEN bool_or(moved) THEN sum(x * y) / sum(x * x) END AS elasticity
  FROM centred WHERE n > 1 GROUP BY ALL)
SELECT s.level, s.product_title, products, observations, elasticity,
       CASE WHEN observations - products > 1
            THEN sqrt(sum((y - elasticity * x) ** 2) / (observations - products - 1) / sum(x * x)) END AS std_error
FROM slopes s JOIN centred c ON c.level = s.level AND c.product_title IS NOT DISTINCT FROM s.product_title AND n > 1
GROUP BY s.level, s.product_title, products, observations, elasticity"""
