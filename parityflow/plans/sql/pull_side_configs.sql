WITH lists AS (
  SELECT job_id, job_type, pre_steps FROM job_configs
  WHERE (CASE WHEN json_valid(pre_steps) THEN json_type(pre_steps) END) = 'ARRAY'),
els AS (
  SELECT job_id, job_type, i AS position, json_extract(pre_steps, '$[' || i || ']') AS el
  FROM (SELECT *, unnest(range(CAST(json_array_length(pre_steps) AS BIGINT))) AS i FROM lists)),
cls AS (
  SELECT job_id, job_type, CAST(position AS INTEGER) AS position, el,
    CASE WHEN json_type(el) = 'OBJECT' AND json_type(el, '$.pre_step_type') = 'VARCHAR' THEN json_extract_string(el, '$.pre_step_type') END AS tag
  FROM els),
steps AS (
  SELECT job_id, job_type, position, el,
    CASE WHEN tag IN ('change_since_append', 'ddb_config_pull') THEN 'known' WHEN tag IS NOT NULL AND tag <> '' THEN 'unknown' ELSE 'invalid' END AS step_class,
    CASE WHEN tag IS NOT NULL AND tag <> '' THEN tag END AS step_type
  FROM cls),
lastpull AS (
  SELECT job_id, job_type, el FROM (SELECT *, row_number() OVER (PARTITION BY job_id, job_type ORDER BY position DESC) AS rn FROM steps WHERE step_class = 'known' AND step_type = 'ddb_config_pull') WHERE rn = 1),
tabs AS (
  SELECT DISTINCT job_id, job_type, json_extract_string(t, '$') AS table_name FROM (
    SELECT job_id, job_type, unnest(json_extract(el, '$.tables[*]')) AS t FROM lastpull WHERE json_type(el, '$.tables') = 'ARRAY')
  WHERE json_type(t) = 'VARCHAR' AND json_extract_string(t, '$') <> ''),
side AS (SELECT DISTINCT ON (job_id, job_type) job_id, job_type, to_json(service_config) AS config_row FROM service_config)
SELECT t.job_id, t.job_type, t.table_name, s.config_row IS NOT NULL AS found, s.config_row
FROM tabs t LEFT JOIN side s ON t.table_name = 'service_config' AND s.job_id = t.job_id AND s.job_type = t.job_type
