WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY TRY_CAST(last_updated_time AS TIMESTAMPTZ) DESC NULLS LAST, last_updated_time DESC) AS rn
    FROM job_runs) WHERE rn = 1),
p AS (SELECT l.run_id, c.next_jobs FROM latest l JOIN job_configs c ON c.job_id = l.job_id AND c.job_type = l.job_type WHERE l.status IN ('COMPLETED', 'SUCCESS')),
k AS (SELECT run_id, unnest(range(len(next_jobs))) AS i, next_jobs FROM p WHERE next_jobs IS NOT NULL)
SELECT k.run_id AS parent_run_id, CAST(k.i AS INTEGER) AS position, k.next_jobs[k.i + 1].id AS child_job_id, k.next_jobs[k.i + 1].type AS child_job_type,
  EXISTS (SELECT 1 FROM job_configs c WHERE c.job_id = k.next_jobs[k.i + 1].id AND c.job_type = k.next_jobs[k.i + 1].type) AS child_config_found
FROM k
