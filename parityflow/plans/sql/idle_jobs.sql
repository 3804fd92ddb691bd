WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY TRY_CAST(last_updated_time AS TIMESTAMPTZ) DESC NULLS LAST, last_updated_time DESC) AS rn
    FROM job_runs) WHERE rn = 1),
r AS (SELECT job_id, job_type, count(*) AS n FROM latest WHERE status = 'RUNNING' GROUP BY ALL)
SELECT c.job_id, c.job_type, c.concurrent_runs_enabled, coalesce(r.n, 0) AS running_runs
FROM job_configs c LEFT JOIN r ON r.job_id = c.job_id AND r.job_type = c.job_type
WHERE c.enabled AND (coalesce(r.n, 0) = 0 OR c.concurrent_runs_enabled)
