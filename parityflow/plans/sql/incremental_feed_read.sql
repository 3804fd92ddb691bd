WITH feeds AS (
  SELECT DISTINCT job_id, job_type,
    CASE WHEN json_valid(job_param) THEN
      CASE WHEN json_type(job_param, '$.source.name') = 'VARCHAR' THEN json_extract_string(job_param, '$.source.name') END END AS feed,
    CASE WHEN json_valid(pre_steps) THEN
      CASE WHEN json_type(pre_steps) = 'ARRAY' THEN
        len(list_filter(CAST(json_extract(pre_steps, '$[*]') AS JSON[]),
          lambda s: json_type(s) = 'OBJECT' AND json_extract(s, '$.pre_step_type') = '"change_since_append"')) > 0 END END AS changes_only
  FROM job_configs),
marks AS (
  SELECT job_id, job_type, max(TRY_CAST(start_time AS TIMESTAMPTZ)) AS mark
  FROM job_runs WHERE status = 'COMPLETED' GROUP BY ALL),
jobs AS (
  SELECT f.job_id, f.job_type, f.feed, CASE WHEN f.changes_only THEN m.mark END AS mark
  FROM feeds f LEFT JOIN marks m ON m.job_id = f.job_id AND m.job_type = f.job_type)
SELECT j.job_id, j.job_type, r.record_id, r.record_key, r.changed_at, r.body
FROM jobs j JOIN (SELECT DISTINCT * FROM source_records) r ON r.source_name = j.feed
WHERE j.mark IS NULL OR r.changed_at >= j.mark
