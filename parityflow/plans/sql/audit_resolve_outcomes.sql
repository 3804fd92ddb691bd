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
  FROM f)
SELECT CASE WHEN coalesce(run_id, '') = '' THEN '<missing>' ELSE run_id END AS run_id, '2026-03-30T12:00:00.000000Z' AS time,
  CASE WHEN coalesce(job_id, '') = '' THEN '<unknown>' ELSE job_id END AS job_id, 'GetConfig' AS stage,
  CASE WHEN error IS NULL THEN 'SUCCESS' ELSE 'FAILED' END AS status, CAST(1777464000 AS BIGINT) AS delete_at FROM res
