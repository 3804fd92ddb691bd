WITH v AS (
  SELECT DISTINCT j.run_id, j.last_updated_time, j.status
  FROM job_runs j WHERE j.run_id IN (SELECT run_id FROM run_requests WHERE run_id IS NOT NULL))
SELECT run_id, last_updated_time,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY TRY_CAST(last_updated_time AS TIMESTAMPTZ) NULLS FIRST, last_updated_time) AS INTEGER) AS version_number,
       status
FROM v
