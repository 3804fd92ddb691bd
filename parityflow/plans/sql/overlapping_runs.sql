WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY TRY_CAST(last_updated_time AS TIMESTAMPTZ) DESC NULLS LAST, last_updated_time DESC) AS rn
    FROM job_runs) WHERE rn = 1),
jobs AS (SELECT DISTINCT job_id, job_type FROM job_configs WHERE concurrent_runs_enabled = false),
r AS (
  SELECT l.run_id, l.job_id, l.job_type, TRY_CAST(l.start_time AS TIMESTAMPTZ) AS s,
         CASE WHEN l.end_time = '' THEN TRY_CAST(l.start_time AS TIMESTAMPTZ) + INTERVAL 24 HOURS ELSE TRY_CAST(l.end_time AS TIMESTAMPTZ) END AS e
  FROM latest l JOIN jobs j ON j.job_id = l.job_id AND j.job_type = l.job_type WHERE l.start_time <> '')
SELECT a.run_id, a.job_id, a.job_type, count(DISTINCT b.run_id) AS overlaps, min(b.run_id) AS first_overlap_run_id
FROM r a JOIN r b ON a.job_id = b.job_id AND a.job_type = b.job_type AND a.run_id <> b.run_id AND a.s < b.e AND b.s < a.e
GROUP BY ALL
