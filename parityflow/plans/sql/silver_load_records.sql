WITH readable AS (
  SELECT * FROM source_records
  WHERE source_name IS NOT NULL AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_name, record_key ORDER BY changed_at DESC NULLS LAST, record_id DESC) AS rn
  FROM readable)
SELECT source_name, record_key, record_id, changed_at,
  CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS name,
  CASE WHEN json_type(body, '$.rank') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(body, '$.rank') AS BIGINT) END AS rank,
  CASE WHEN json_type(body, '$.active') = 'BOOLEAN' THEN CAST(json_extract(body, '$.active') AS BOOLEAN) END AS active
FROM ranked WHERE rn = 1
