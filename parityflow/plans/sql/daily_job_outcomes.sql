WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY TRY_CAST(last_updated_time AS TIMESTAMPTZ) DESC NULLS LAST, last_updated_time DESC) AS rn
    FROM job_runs) WHERE rn = 1)
SELECT CAST(TRY_CAST(end_time AS TIMESTAMPTZ) AS DATE) AS end_date, job_type, count(*) FILTER (WHERE status IN ('COMPLETED', 'SUCCESS')) AS succeeded, count(*) FILTER (WHERE status = 'FAILED') AS failed
FROM latest WHERE status IN ('COMPLETED', 'SUCCESS', 'FAILED') AND end_time <> '' GROUP BY ALL
