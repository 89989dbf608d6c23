"""DuckDB SQL stating the results of the monitoring reports."""

from __future__ import annotations

from shelfprice.plans.listings_sql import TOP_TITLES_CTE, nan_null

PRICE_HISTORY_CHANGES_SQL = f"""
WITH ranked AS (
  SELECT asin, run_id, fetched_at, {nan_null('product_price')} AS price,
         row_number() OVER (PARTITION BY asin, run_id ORDER BY fetched_at DESC, landed_at DESC,
                            search_term ASC NULLS FIRST, product_url ASC NULLS FIRST,
                            {nan_null('product_price')} ASC NULLS FIRST) AS rn
  FROM raw_listings),
runs AS (SELECT asin, run_id, fetched_at, price FROM ranked WHERE rn = 1),
prev AS (SELECT *, last_value(price IGNORE NULLS) OVER (
  PARTITION BY asin ORDER BY fetched_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_price FROM runs)
SELECT asin, run_id, fetched_at, price AS product_price, previous_price, price - previous_price AS price_change
FROM prev WHERE price IS NOT NULL AND previous_price IS NOT NULL AND price <> previous_price"""

TITLE_PRICE_BANDS_SQL = f"""
WITH {TOP_TITLES_CTE.format(source="raw_listings")},
r AS (SELECT CASE WHEN product_title IN (SELECT title FROM top) THEN product_title ELSE 'others' END AS bucket,
             {nan_null('product_price')} AS price FROM raw_listings)
SELECT bucket, count(*) AS listings, count(price) AS priced,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS p75
FROM r GROUP BY bucket"""
