WITH v AS (
  SELECT DISTINCT run_id, last_updated_time, TRY_CAST(last_updated_time AS TIMESTAMPTZ) AS t FROM job_runs WHERE status = 'RUNNING'),
g AS (
  SELECT run_id, (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY run_id ORDER BY t NULLS FIRST, last_updated_time))) / 1e6 AS gap FROM v)
SELECT run_id, count(*) AS running_versions, max(gap) AS max_gap_seconds FROM g GROUP BY run_id HAVING count(*) >= 2
