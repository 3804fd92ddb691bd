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
SELECT l.run_id, i.payload,
  CASE WHEN (CASE WHEN json_valid(i.payload) THEN json_type(i.payload) END) = 'OBJECT' AND json_type(i.payload, '$.batch_size') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(i.payload, '$.batch_size') AS INTEGER) END AS batch_size,
  i.run_id IS NULL AS dangling
FROM latest l LEFT JOIN items i ON i.run_id = l.run_id WHERE l.status = 'RUNNING'
