"""DuckDB SQL stating the results of model inputs and metrics that SQL can state."""

from __future__ import annotations

from shelfprice.plans.listings_sql import FEATURE_NAMES, FIT_SET_SQL, nan_null

REGRESSION_METRICS_SQL = f"""
WITH d AS (SELECT product_price AS y, product_original_price AS p FROM raw_listings
           WHERE {nan_null('product_price')} IS NOT NULL AND {nan_null('product_original_price')} IS NOT NULL)
SELECT count(*) AS n,
  1 - avg((y - p) * (y - p)) / NULLIF(var_pop(y), 0) AS r2,
  avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse, avg((y - p) * (y - p)) AS mse,
  avg((p - (SELECT avg(y) FROM d)) * (p - (SELECT avg(y) FROM d))) AS explained_variance
FROM d"""

ASSEMBLE_FEATURE_ROWS_SQL = f"""
SELECT [{", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURE_NAMES)}] AS features, CAST(price AS DOUBLE) AS price
FROM ({FIT_SET_SQL})"""

FEATURE_SCALING_STATISTICS_SQL = f"WITH f AS ({FIT_SET_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {i} AS position, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS std FROM f" for i, c in enumerate(FEATURE_NAMES))
