WITH v AS (
  SELECT DISTINCT run_id, last_updated_time, status FROM job_runs),
p AS (
  SELECT lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS n
  FROM v WINDOW w AS (PARTITION BY run_id ORDER BY TRY_CAST(last_updated_time AS TIMESTAMPTZ) NULLS FIRST, last_updated_time))
SELECT from_status, to_status, count(*) AS transitions FROM p WHERE n > 1 GROUP BY ALL
