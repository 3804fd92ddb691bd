WITH d AS (
  SELECT json_extract_string(item, '$.run_id.S') AS run_id,
         json_extract_string(item, '$.payload.S') AS payload,
         TRY_CAST(json_extract_string(item, '$.ttl.N') AS BIGINT) AS ttl
  FROM param_items WHERE json_valid(item)),
items AS (SELECT DISTINCT run_id, payload, ttl FROM d WHERE run_id IS NOT NULL),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY TRY_CAST(last_updated_time AS TIMESTAMPTZ) DESC NULLS LAST, last_updated_time DESC) AS rn
    FROM job_runs) WHERE rn = 1)
SELECT l.job_id, count(*) AS items, avg(strlen(i.payload)) AS avg_bytes, max(strlen(i.payload)) AS max_bytes, count(*) FILTER (WHERE strlen(i.payload) > 8192) AS over_8kb
FROM items i LEFT JOIN latest l ON l.run_id = i.run_id GROUP BY l.job_id
