WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY TRY_CAST(last_updated_time AS TIMESTAMPTZ) DESC NULLS LAST, last_updated_time DESC) AS rn
    FROM job_runs) WHERE rn = 1),
f AS (SELECT *, (epoch_us(TRY_CAST(end_time AS TIMESTAMPTZ)) - epoch_us(TRY_CAST(start_time AS TIMESTAMPTZ))) / 1e6 AS d FROM latest WHERE status IN ('COMPLETED', 'SUCCESS', 'FAILED') AND start_time <> '' AND end_time <> '')
SELECT job_id, job_type, count(*) AS runs, count(*) FILTER (WHERE status IN ('COMPLETED', 'SUCCESS')) AS succeeded, count(*) FILTER (WHERE status = 'FAILED') AS failed, avg(d) AS avg_seconds, max(d) AS max_seconds FROM f GROUP BY ALL
