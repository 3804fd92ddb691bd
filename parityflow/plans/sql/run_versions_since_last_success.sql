WITH marks AS (
  SELECT job_id, job_type, max(TRY_CAST(start_time AS TIMESTAMPTZ)) AS mark
  FROM job_runs WHERE status = 'COMPLETED' GROUP BY ALL)
SELECT DISTINCT r.run_id, r.job_id, r.job_type, r.status, r.last_updated_time
FROM job_runs r LEFT JOIN marks m ON m.job_id IS NOT DISTINCT FROM r.job_id AND m.job_type IS NOT DISTINCT FROM r.job_type
WHERE m.mark IS NULL OR TRY_CAST(r.last_updated_time AS TIMESTAMPTZ) >= m.mark
