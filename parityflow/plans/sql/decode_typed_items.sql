WITH d AS (
  SELECT json_extract_string(item, '$.run_id.S') AS run_id,
         json_extract_string(item, '$.payload.S') AS payload,
         TRY_CAST(json_extract_string(item, '$.ttl.N') AS BIGINT) AS ttl
  FROM param_items WHERE json_valid(item)),
items AS (SELECT DISTINCT run_id, payload, ttl FROM d WHERE run_id IS NOT NULL)
SELECT * FROM items
