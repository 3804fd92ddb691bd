WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY TRY_CAST(last_updated_time AS TIMESTAMPTZ) DESC NULLS LAST, last_updated_time DESC) AS rn
    FROM job_runs) WHERE rn = 1)
SELECT run_id, '2026-03-30T00:00:00Z' AS last_updated_time, job_id, job_type, trigger_type, status, start_time, end_time, next_scheduled_run_time,
  '2026-03-30T00:00:00Z' AS last_heartbeat_time, expiry_time, mark_for_delete, custom_attributes, error, delete_at
FROM latest WHERE status = 'RUNNING'
