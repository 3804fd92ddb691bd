WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY TRY_CAST(last_updated_time AS TIMESTAMPTZ) DESC NULLS LAST, last_updated_time DESC) AS rn
    FROM job_runs) WHERE rn = 1),
u AS (SELECT run_id, status, row_number() OVER (PARTITION BY run_id ORDER BY TRY_CAST(time AS TIMESTAMPTZ) DESC, (status = 'FAILED') DESC) AS rn FROM job_audit_log WHERE stage = 'UpdateJobStatus')
SELECT u.run_id, u.status AS audit_status, l.status AS run_status FROM u LEFT JOIN latest l ON l.run_id = u.run_id
WHERE u.rn = 1 AND ((u.status = 'SUCCESS' AND l.status IS DISTINCT FROM 'COMPLETED') OR (u.status = 'FAILED' AND l.status IS DISTINCT FROM 'FAILED'))
