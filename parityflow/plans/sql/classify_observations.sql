WITH o AS (SELECT DISTINCT * FROM runner_observations),
n AS (
  SELECT *, CASE WHEN runner_type = 'Databricks' THEN
      CASE WHEN life_cycle_state IN ('PENDING', 'RUNNING') THEN 'RUNNING'
           WHEN life_cycle_state = 'TERMINATED' AND result_state = 'SUCCESS' THEN 'SUCCESS'
           WHEN life_cycle_state IN ('TERMINATED', 'INTERNAL_ERROR') THEN 'FAILED' END
    ELSE job_status END AS job_status_norm
  FROM o),
c AS (
  SELECT run_id, observed_at, poll_count, runner_type, job_status_norm,
    CASE WHEN runner_type IS NULL OR runner_type NOT IN ('ECS_Fargate', 'Databricks') THEN 'ERROR'
         WHEN trigger_status = 'TRIGGER_FAILED' THEN 'FINAL'
         WHEN poll_count >= 120 THEN 'ERROR'
         WHEN job_status_norm = 'RUNNING' THEN 'LIVE'
         ELSE 'FINAL' END AS outcome
  FROM n)
SELECT * FROM c
