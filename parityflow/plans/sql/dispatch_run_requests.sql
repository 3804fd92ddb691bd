WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY TRY_CAST(last_updated_time AS TIMESTAMPTZ) DESC NULLS LAST, last_updated_time DESC) AS rn
    FROM job_runs) WHERE rn = 1),
vers AS (SELECT DISTINCT run_id, last_updated_time, job_id, job_type, status FROM job_runs),
f AS (
  SELECT r.request_id, r.run_id, r.requested_at, r.last_updated_time AS want,
         (SELECT count(*) FROM latest l WHERE l.run_id = r.run_id) > 0 AS run_found,
         CASE WHEN coalesce(r.last_updated_time, '') = '' THEN l.last_updated_time ELSE v.last_updated_time END AS last_updated_time,
         CASE WHEN coalesce(r.last_updated_time, '') = '' THEN l.job_id ELSE v.job_id END AS job_id,
         CASE WHEN coalesce(r.last_updated_time, '') = '' THEN l.job_type ELSE v.job_type END AS job_type,
         CASE WHEN coalesce(r.last_updated_time, '') = '' THEN l.status ELSE v.status END AS status,
         v.run_id IS NOT NULL AS version_found
  FROM run_requests r
  LEFT JOIN latest l ON l.run_id = r.run_id
  LEFT JOIN vers v ON v.run_id = r.run_id AND v.last_updated_time = r.last_updated_time),
res AS (
  SELECT request_id, run_id, requested_at, last_updated_time, job_id, job_type, status,
    CASE WHEN coalesce(run_id, '') = '' THEN 'MISSING_RUN_ID'
         WHEN NOT run_found THEN 'RUN_NOT_FOUND'
         WHEN coalesce(want, '') <> '' AND NOT version_found THEN 'VERSION_NOT_FOUND'
         WHEN coalesce(job_id, '') = '' OR coalesce(job_type, '') = '' THEN 'MISSING_JOB_KEYS'
         WHEN NOT EXISTS (SELECT 1 FROM job_configs c WHERE c.job_id = f.job_id AND c.job_type = f.job_type) THEN 'CONFIG_NOT_FOUND'
    END AS error
  FROM f),
lists AS (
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
side AS (SELECT DISTINCT ON (job_id, job_type) job_id, job_type, to_json(service_config) AS config_row FROM service_config),
pulled AS (
SELECT t.job_id, t.job_type, t.table_name, s.config_row IS NOT NULL AS found, s.config_row
FROM tabs t LEFT JOIN side s ON t.table_name = 'service_config' AND s.job_id = t.job_id AND s.job_type = t.job_type),
marks AS (
  SELECT job_id, job_type, start_time FROM (
    SELECT job_id, job_type, start_time, row_number() OVER (PARTITION BY job_id, job_type ORDER BY TRY_CAST(start_time AS TIMESTAMPTZ) DESC NULLS LAST, start_time DESC) AS rn
    FROM job_runs WHERE status = 'COMPLETED') WHERE rn = 1),
wants AS (SELECT DISTINCT job_id, job_type FROM steps WHERE step_class = 'known' AND step_type = 'change_since_append'),
maps AS (SELECT job_id, job_type, map_from_entries(list(struct_pack(k := table_name, v := config_row))) AS pulled_tables FROM pulled GROUP BY ALL)
SELECT r.request_id, r.run_id, r.job_id, r.job_type, c.job_runner.type AS runner_type,
  CASE c.job_runner.type WHEN 'ECS_Fargate' THEN 'ECS' WHEN 'Databricks' THEN 'DATABRICKS' ELSE 'UNKNOWN_RUNNER' END AS route,
  CASE WHEN w.job_id IS NOT NULL THEN m.start_time END AS last_successful_start_time,
  p.pulled_tables, c.job_param
FROM res r JOIN job_configs c ON c.job_id = r.job_id AND c.job_type = r.job_type
LEFT JOIN wants w ON w.job_id = r.job_id AND w.job_type = r.job_type
LEFT JOIN marks m ON m.job_id = r.job_id AND m.job_type = r.job_type
LEFT JOIN maps p ON p.job_id = r.job_id AND p.job_type = r.job_type
WHERE r.error IS NULL
