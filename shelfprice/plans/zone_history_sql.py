"""DuckDB SQL stating what readers of the listing zone see after each run."""

from __future__ import annotations

from shelfprice.plans.listings_sql import nan_null

ZONE_VERSIONS_SQL = f"""
WITH runs AS (
  SELECT run_id, status = 'succeeded' AS ok,
         CAST(count(*) FILTER (status = 'succeeded') OVER (ORDER BY started_at, run_id) AS INTEGER) AS version FROM ingest_runs),
zone AS (
  SELECT version, asin, count(*) AS n, min({nan_null('product_price')}) AS price
  FROM raw_listings JOIN runs USING (run_id) WHERE ok GROUP BY ALL),
changes AS (
  SELECT coalesce(a.version, b.version + 1) AS version, sum(a.n) AS listings, count(a.asin) AS products,
         count(*) FILTER (b.asin IS NULL) AS added, count(*) FILTER (a.asin IS NULL) AS removed,
         count(*) FILTER (a.asin IS NOT NULL AND b.asin IS NOT NULL AND a.price IS DISTINCT FROM b.price) AS repriced
  FROM zone a FULL JOIN zone b ON a.asin = b.asin AND a.version = b.version + 1 GROUP BY 1)
SELECT run_id, version, CAST(coalesce(listings, 0) AS BIGINT) AS listings, coalesce(products, 0) AS products,
       CASE WHEN ok THEN coalesce(added, 0) ELSE 0 END AS added, CASE WHEN ok THEN coalesce(removed, 0) ELSE 0 END AS removed,
       CASE WHEN ok THEN coalesce(repriced, 0) ELSE 0 END AS repriced
FROM runs LEFT JOIN changes USING (version)"""
