"""DuckDB SQL stating the results of search-term, response and run reports."""

from __future__ import annotations

# A response is usable when it has status 200 and a JSON object body holding a products array.
USABLE = ("(CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) "
          "THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.products'), '') = 'ARRAY' "
          "ELSE false END)")

DISTINCT_SEARCH_TERMS_SQL = "SELECT term, count(*) AS ids FROM search_terms GROUP BY term"

NEW_SEARCH_TERMS_SQL = """
SELECT term, min(added_at) FILTER (WHERE term_list = 'secondary') AS first_added
FROM search_terms GROUP BY term
HAVING count(*) FILTER (WHERE term_list = 'secondary') > 0 AND count(*) FILTER (WHERE term_list = 'primary') = 0"""

QUARANTINE_FAILED_RESPONSES_SQL = f"""
SELECT response_id, run_id, term, status,
  CASE WHEN status IS NULL THEN 'no_response'
       WHEN status <> 200 THEN 'http_error'
       WHEN body IS NULL THEN 'null_body'
       WHEN NOT json_valid(body) THEN 'malformed_json'
       ELSE 'no_products' END AS reason
FROM search_responses WHERE NOT coalesce({USABLE}, false)"""

RESPONSE_TOP_KEYS_SQL = """
SELECT key_name, count(*) AS responses FROM (
  SELECT DISTINCT response_id, unnest(json_keys(body)) AS key_name
  FROM search_responses WHERE json_valid(body) AND json_type(body) = 'OBJECT')
GROUP BY key_name"""

TERM_FETCH_COVERAGE_SQL = f"""
WITH r AS (SELECT term_id, term, coalesce({USABLE}, false) AS usable,
                  CASE WHEN coalesce({USABLE}, false) THEN json_array_length(CASE WHEN {USABLE} THEN body END, '$.products') END AS n
           FROM search_responses)
SELECT term_id, min(term) AS term, count(*) AS requests, count(*) FILTER (WHERE usable) AS usable,
       count(*) - count(*) FILTER (WHERE usable) AS failed, CAST(coalesce(sum(n), 0) AS BIGINT) AS products
FROM r GROUP BY term_id"""

RUN_INGEST_SUMMARY_SQL = """
WITH l AS (
  SELECT r.run_id, l.asin,
    CASE WHEN r.finished_at IS NOT NULL THEN l.landed_at > r.finished_at
         ELSE l.landed_at > l.fetched_at + INTERVAL 1 DAY END AS late
  FROM raw_listings l JOIN ingest_runs r ON l.run_id = r.run_id),
a AS (SELECT run_id, count(*) AS rows, count(DISTINCT asin) AS products, count(*) FILTER (WHERE late) AS late_rows
      FROM l GROUP BY run_id)
SELECT r.run_id, r.status, coalesce(a.rows, 0) AS rows, coalesce(a.products, 0) AS products,
       coalesce(a.late_rows, 0) AS late_rows
FROM ingest_runs r LEFT JOIN a ON r.run_id = a.run_id"""

RESUME_INTERRUPTED_INGEST_SQL = f"""
WITH weeks AS (SELECT DISTINCT scheduled_for FROM ingest_runs WHERE status IN ('failed', 'stopped')),
texts AS (SELECT DISTINCT term FROM search_terms),
covered AS (
  SELECT DISTINCT r.scheduled_for, t.term
  FROM search_responses s JOIN ingest_runs r ON s.run_id = r.run_id JOIN search_terms t ON s.term_id = t.term_id
  WHERE coalesce({USABLE.replace('status', 's.status').replace('body', 's.body')}, false))
SELECT w.scheduled_for, x.term FROM weeks w CROSS JOIN texts x
WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.scheduled_for = w.scheduled_for AND c.term = x.term)"""

_NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _number(expr: str) -> str:
    cleaned = f"replace(regexp_replace({expr}, '^\\$', ''), ',', '')"
    return f"CASE WHEN regexp_matches({cleaned}, '{_NUMBER}') THEN TRY_CAST({cleaned} AS DOUBLE) END"


def _flag(expr: str) -> str:
    return f"CASE WHEN {expr} = 'true' THEN true WHEN {expr} = 'false' THEN false END"


def _text(key: str) -> str:
    return f"json_extract_string(e, '$.{key}')"


INGEST_SEARCH_RESPONSES_SQL = f"""
WITH u AS (SELECT * FROM search_responses WHERE coalesce({USABLE}, false)),
x AS (SELECT u.response_id, u.run_id, u.term, u.requested_at,
             unnest(CAST(json_extract(u.body, '$.products') AS JSON[])) AS e,
             unnest(range(CAST(json_array_length(u.body, '$.products') AS BIGINT))) AS i
      FROM u)
SELECT response_id, CAST(i AS INTEGER) AS position, run_id, term, requested_at,
  {_text('asin')} AS asin, {_text('product_title')} AS product_title,
  {_number(_text('product_price'))} AS product_price,
  {_number(_text('product_original_price'))} AS product_original_price,
  {_number(_text('product_star_rating'))} AS product_star_rating,
  {_number(_text('product_num_ratings'))} AS product_num_ratings,
  TRY_CAST({_text('offers_count')} AS INTEGER) AS offers_count,
  {_flag(_text('is_best_seller'))} AS is_best_seller, {_flag(_text('is_prime'))} AS is_prime,
  {_flag(_text('is_editors_choice'))} AS is_editors_choice, {_flag(_text('climate_pledge'))} AS climate_pledge,
  {_text('sales_volume')} AS sales_volume, {_text('product_url')} AS product_url,
  {_text('product_photo')} AS product_photo, {_text('product_delivery_info')} AS product_delivery_info,
  {_text('product_stock_message')} AS product_stock_message
FROM x"""

STREAM_INGEST_RESPONSES_SQL = f"""
SELECT response_id, position, asin, product_title, product_price FROM ({INGEST_SEARCH_RESPONSES_SQL})"""
