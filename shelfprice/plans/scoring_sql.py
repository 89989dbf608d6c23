"""DuckDB SQL stating the results of scoring-request quarantine."""

from __future__ import annotations

QUARANTINE_SCORING_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id)
SELECT request_id, endpoint, received_at,
  CASE WHEN body IS NULL THEN 'null_body'
       WHEN NOT json_valid(body) THEN 'malformed_json'
       ELSE 'wrong_shape' END AS reason
FROM r
WHERE body IS NULL OR NOT json_valid(body)
   OR (endpoint = 'function' AND json_type(body) <> 'ARRAY')
   OR (endpoint = 'http' AND (json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.data'), '') <> 'ARRAY'))"""
