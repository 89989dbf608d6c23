"""DuckDB SQL stating the results of the raw-zone profiles."""

from __future__ import annotations

from shelfprice.plans.listings_sql import PROCESSED_COLUMN_NAMES, PROCESSED_LISTINGS_SQL, nan_null

_NUMERIC = ["offers_count", "product_num_ratings", "product_original_price", "product_price", "product_star_rating"]

DESCRIBE_LISTING_MEASURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({nan_null(f'CAST({c} AS DOUBLE)')}) AS n, "
    f"avg({nan_null(f'CAST({c} AS DOUBLE)')}) AS mean, stddev_samp({nan_null(f'CAST({c} AS DOUBLE)')}) AS stddev, "
    f"min({nan_null(f'CAST({c} AS DOUBLE)')}) AS min, max({nan_null(f'CAST({c} AS DOUBLE)')}) AS max FROM raw_listings"
    for c in _NUMERIC)

_FLAGS = ["climate_pledge", "is_editors_choice", "is_best_seller", "is_prime"]

FLAG_VALUE_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS flag, CAST({c} AS INTEGER) AS value, count(*) AS rows FROM raw_listings GROUP BY {c}"
    for c in _FLAGS)

TITLE_DISTINCT_COUNT_SQL = """
SELECT count(DISTINCT product_title) + max(CASE WHEN product_title IS NULL THEN 1 ELSE 0 END) AS titles
FROM raw_listings"""

ASIN_UNIQUENESS_RATIO_SQL = """
SELECT count(*) AS rows, count(DISTINCT asin) AS distinct_asin,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(DISTINCT asin) / count(*) END AS ratio
FROM raw_listings"""

TITLE_VALUE_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, product_title ASC NULLS LAST) AS INTEGER) AS rank,
       product_title, count(*) AS listings
FROM raw_listings GROUP BY product_title"""

# Column order, SQL type name and position of the raw listing table, as the profile reports them.
RAW_COLUMNS = [
    ("asin", "string"), ("climate_pledge", "boolean"), ("is_editors_choice", "boolean"),
    ("is_best_seller", "boolean"), ("is_prime", "boolean"), ("offers_count", "int"),
    ("product_delivery_info", "string"), ("product_num_ratings", "double"), ("product_original_price", "double"),
    ("product_photo", "string"), ("product_price", "double"), ("product_star_rating", "double"),
    ("product_stock_message", "string"), ("product_title", "string"), ("product_url", "string"),
    ("sales_volume", "string"), ("search_term", "string"), ("run_id", "bigint"), ("fetched_at", "timestamp"),
    ("landed_at", "timestamp"),
]

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i} AS ordinal, '{t}' AS data_type, count(*) - count({c}) AS nulls "
    f"FROM raw_listings" for i, (c, t) in enumerate(RAW_COLUMNS, start=1))

_RAW_NAMES = ", ".join(c for c, _ in RAW_COLUMNS)
_PROCESSED_NAMES = ", ".join(PROCESSED_COLUMN_NAMES)

DUPLICATE_ROW_GROUPS_SQL = f"""
WITH raw_groups AS (SELECT count(*) AS n FROM raw_listings GROUP BY {_RAW_NAMES}),
proc AS ({PROCESSED_LISTINGS_SQL}),
proc_groups AS (SELECT count(*) AS n FROM proc GROUP BY {_PROCESSED_NAMES})
SELECT 'raw' AS dataset, count(*) FILTER (WHERE n > 1) AS groups, CAST(sum(n) - count(*) AS BIGINT) AS surplus
FROM raw_groups
UNION ALL
SELECT 'processed', count(*) FILTER (WHERE n > 1), CAST(sum(n) - count(*) AS BIGINT) FROM proc_groups"""

DROP_DUPLICATE_ROWS_SQL = """
SELECT asin, product_title, product_price, search_term, run_id, fetched_at, landed_at
FROM (SELECT DISTINCT * FROM raw_listings)"""

PREVIEW_LISTINGS_SQL = """
SELECT asin, product_title, product_price, search_term, fetched_at, landed_at FROM raw_listings
ORDER BY fetched_at, asin, search_term, landed_at LIMIT 5"""
