"""DuckDB SQL stating the results of the listing cleaning and feature reports.

Each constant states what one report returns over views named after the
input tables (``raw_listings`` ...). They are independent restatements used
to test the Spark jobs, written plainly rather than for speed.
"""

from __future__ import annotations


def half_up(expr: str, scale: int) -> str:
    """Half-up rounding of the shortest decimal form of a double, as Spark's ``round`` does."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {scale}) AS DOUBLE)"


def nan_null(col: str) -> str:
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


SALES_DIGITS = ("TRY_CAST(CAST(TRY_CAST(NULLIF(regexp_replace(sales_volume, '[^0-9]', '', 'g'), '') AS INTEGER)"
                " AS BIGINT) * (CASE WHEN contains(sales_volume, 'K') THEN 1000 ELSE 1 END) AS INTEGER)")

_O = nan_null("product_original_price")
_P = nan_null("product_price")

PRICE_METRIC_COLUMNS = f"""
  CAST({half_up(f"CASE WHEN {_O} - {_P} > 0 THEN {_O} - {_P} ELSE 0 END", 2)} AS FLOAT) AS discount,
  CAST({half_up(f"CASE WHEN {_P} - {_O} > 0 THEN {_P} - {_O} ELSE 0 END", 2)} AS FLOAT) AS profit,
  CAST({half_up(f"CASE WHEN {_O} - {_P} > 0 THEN (CASE WHEN {_O} = 0 THEN NULL ELSE ({_O} - {_P}) / {_O} * 100 END)"
                " ELSE 0 END", 2)} AS FLOAT) AS discount_percentage,
  CAST({half_up(f"CASE WHEN {_P} - {_O} > 0 THEN (CASE WHEN {_P} = 0 THEN NULL ELSE ({_P} - {_O}) / {_P} * 100 END)"
                " ELSE 0 END", 2)} AS FLOAT) AS profit_percentage"""

TRANSFORMED_COLUMNS_SQL = f"""
  CAST(is_best_seller AS INTEGER) AS is_best_seller,
  CAST(is_prime AS INTEGER) AS is_prime,
  offers_count,
  TRY_CAST(trunc({nan_null("product_num_ratings")}) AS INTEGER) AS product_num_ratings,
  {_O} AS product_original_price,
  {_P} AS product_price,
  CAST({nan_null("product_star_rating")} AS FLOAT) AS product_star_rating,
  product_title,
  {SALES_DIGITS} AS sales_volume,
  {PRICE_METRIC_COLUMNS}"""

TRANSFORMED_LISTINGS_SQL = f"SELECT {TRANSFORMED_COLUMNS_SQL} FROM raw_listings"

PRICE_METRICS_SQL = f"""
SELECT asin, run_id, product_original_price, product_price, {PRICE_METRIC_COLUMNS}
FROM raw_listings"""

SALES_VOLUME_DIGITS_SQL = f"""
SELECT sales_volume, {SALES_DIGITS} AS volume, count(*) AS rows
FROM raw_listings GROUP BY sales_volume"""

_SCALED_NUMBER = r"([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)([KkMm]?)"

SALES_VOLUME_SCALED_SQL = f"""
WITH s AS (
  SELECT DISTINCT sales_volume,
    regexp_extract(trim(sales_volume), '{_SCALED_NUMBER}', 1) AS num,
    regexp_extract(trim(sales_volume), '{_SCALED_NUMBER}', 2) AS suffix
  FROM raw_listings)
SELECT sales_volume,
  TRY_CAST(trunc(TRY_CAST(replace(num, ',', '') AS DECIMAL(38,6)) *
    (CASE WHEN lower(suffix) = 'k' THEN 1000 WHEN lower(suffix) = 'm' THEN 1000000 ELSE 1 END)) AS BIGINT) AS volume
FROM s"""

CAST_LISTING_TYPES_SQL = f"""
SELECT asin, CAST(is_best_seller AS INTEGER) AS is_best_seller, CAST(is_prime AS INTEGER) AS is_prime,
  TRY_CAST(trunc({nan_null("product_num_ratings")}) AS INTEGER) AS num_ratings,
  {_O} AS original_price,
  CAST({nan_null("product_star_rating")} AS FLOAT) AS star_rating
FROM raw_listings"""

TOP_TITLES_CTE = """
top AS (
  SELECT product_title AS title, count(*) AS listings,
         CAST(row_number() OVER (ORDER BY count(*) DESC, product_title) AS INTEGER) AS rank
  FROM {source} WHERE product_title IS NOT NULL AND product_title <> 'others'
  GROUP BY product_title ORDER BY count(*) DESC, product_title LIMIT 15)"""

TITLE_VOCABULARY_SQL = f"""
WITH {TOP_TITLES_CTE.format(source="raw_listings")},
named AS (
  SELECT rank, title, listings, 'product_title_' || regexp_replace(title, '[^A-Za-z0-9_]', '_', 'g') AS base
  FROM top),
suffixed AS (
  SELECT rank, title, listings, base,
         row_number() OVER (PARTITION BY lower(base) ORDER BY rank) AS dup
  FROM named)
SELECT rank, title AS product_title,
       CASE WHEN dup = 1 THEN base ELSE base || '_' || CAST(dup AS VARCHAR) END AS column_name, listings
FROM suffixed
UNION ALL
SELECT 16, 'others', 'product_title_others',
       CAST((SELECT count(*) FROM raw_listings) - (SELECT coalesce(sum(listings), 0) FROM top) AS BIGINT)"""

BUCKET_RARE_TITLES_SQL = f"""
WITH {TOP_TITLES_CTE.format(source="raw_listings")}
SELECT product_title,
       CASE WHEN product_title IN (SELECT title FROM top) THEN product_title ELSE 'others' END AS bucket,
       count(*) AS rows
FROM raw_listings GROUP BY product_title"""

TITLE_BUCKET_SUMMARY_SQL = f"""
WITH t AS ({TRANSFORMED_LISTINGS_SQL}),
{TOP_TITLES_CTE.format(source="t")}
SELECT CASE WHEN product_title IN (SELECT title FROM top) THEN product_title ELSE 'others' END AS bucket,
       count(*) AS listings,
       avg(CAST(discount_percentage AS DOUBLE)) AS mean_discount_pct,
       CAST(sum(sales_volume) AS BIGINT) AS total_sales_volume
FROM t GROUP BY 1"""

MEAN_FILL_VALUES_SQL = f"""
WITH t AS ({TRANSFORMED_LISTINGS_SQL})
SELECT 'product_num_ratings' AS column_name, {half_up("avg(product_num_ratings)", 0)} AS fill_value,
       count(*) - count(product_num_ratings) AS filled FROM t
UNION ALL
SELECT 'sales_volume', {half_up("avg(sales_volume)", 0)}, count(*) - count(sales_volume) FROM t
UNION ALL
SELECT 'product_star_rating', {half_up("avg(CAST(product_star_rating AS DOUBLE))", 0)},
       count(*) - count(product_star_rating) FROM t"""

MEDIAN_FILL_VALUES_SQL = f"""
WITH t AS ({TRANSFORMED_LISTINGS_SQL})
SELECT 'product_original_price' AS column_name, {half_up("quantile_cont(product_original_price, 0.5)", 0)} AS fill_value,
       count(*) - count(product_original_price) AS filled FROM t
UNION ALL
SELECT 'product_price', {half_up("quantile_cont(product_price, 0.5)", 0)}, count(*) - count(product_price) FROM t"""

_RANK_COLUMNS = ",\n  ".join(
    f"CASE WHEN t.product_title = (SELECT title FROM top WHERE rank = {r}) THEN 1 ELSE 0 END AS product_title_{r:02d}"
    for r in range(1, 16))

PROCESSED_LISTINGS_SQL = f"""
WITH t AS ({TRANSFORMED_LISTINGS_SQL}),
{TOP_TITLES_CTE.format(source="t")},
fills AS (
  SELECT {half_up("avg(product_num_ratings)", 0)} AS nr, {half_up("avg(sales_volume)", 0)} AS sv,
         {half_up("avg(CAST(product_star_rating AS DOUBLE))", 0)} AS st,
         {half_up("quantile_cont(product_original_price, 0.5)", 0)} AS op,
         {half_up("quantile_cont(product_price, 0.5)", 0)} AS pp
  FROM t)
SELECT t.is_best_seller, t.is_prime, t.offers_count,
  coalesce(CAST(t.product_num_ratings AS DOUBLE), fills.nr) AS num_ratings,
  coalesce(t.product_original_price, fills.op) AS original_price,
  coalesce(t.product_price, fills.pp) AS price,
  coalesce(CAST(t.product_star_rating AS DOUBLE), fills.st) AS star_rating,
  coalesce(CAST(t.sales_volume AS DOUBLE), fills.sv) AS sales_volume,
  t.discount, t.profit, t.discount_percentage, t.profit_percentage,
  {_RANK_COLUMNS},
  CASE WHEN t.product_title IN (SELECT title FROM top) THEN 0 ELSE 1 END AS product_title_others
FROM t CROSS JOIN fills"""

PROCESSED_COLUMN_NAMES = [
    "is_best_seller", "is_prime", "offers_count", "num_ratings", "original_price", "price", "star_rating",
    "sales_volume", "discount", "profit", "discount_percentage", "profit_percentage",
    *[f"product_title_{r:02d}" for r in range(1, 16)], "product_title_others",
]

REMAINING_NULLS_AFTER_FILL_SQL = f"""
WITH p AS ({PROCESSED_LISTINGS_SQL}),
counts AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls FROM p" for c in PROCESSED_COLUMN_NAMES
) + """)
SELECT column_name, nulls FROM counts WHERE nulls > 0"""

FEATURE_NAMES = [
    "is_best_seller", "is_prime", "offers_count", "num_ratings", "original_price", "star_rating", "sales_volume",
    *[f"product_title_{r:02d}" for r in range(1, 16)], "product_title_others",
]


def _complete(cols: list[str]) -> str:
    return " AND ".join(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in cols)


FIT_SET_SQL = f"""
SELECT DISTINCT * FROM ({PROCESSED_LISTINGS_SQL}) p
WHERE {_complete([*FEATURE_NAMES, "price"])}"""

ZONE_ROW_COUNTS_SQL = f"""
WITH p AS ({PROCESSED_LISTINGS_SQL}), d AS (SELECT DISTINCT * FROM p)
SELECT 'raw' AS stage, (SELECT count(*) FROM raw_listings) AS row_count
UNION ALL SELECT 'transformed', (SELECT count(*) FROM raw_listings)
UNION ALL SELECT 'processed', (SELECT count(*) FROM p)
UNION ALL SELECT 'deduplicated', (SELECT count(*) FROM d)
UNION ALL SELECT 'complete', (SELECT count(*) FROM d WHERE {_complete(FEATURE_NAMES)})"""
