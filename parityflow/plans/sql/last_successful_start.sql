WITH c AS (
  SELECT job_id, job_type, start_time,
         row_number() OVER (PARTITION BY job_id, job_type ORDER BY TRY_CAST(start_time AS TIMESTAMPTZ) DESC NULLS LAST, start_time DESC) AS rn
  FROM job_runs WHERE status = 'COMPLETED')
SELECT k.job_id, k.job_type, c.start_time AS last_successful_start_time
FROM (SELECT DISTINCT job_id, job_type FROM job_configs) k
LEFT JOIN c ON c.job_id = k.job_id AND c.job_type = k.job_type AND c.rn = 1
