WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY TRY_CAST(last_updated_time AS TIMESTAMPTZ) DESC NULLS LAST, last_updated_time DESC) AS rn
    FROM job_runs) WHERE rn = 1),
r AS (SELECT *, CASE WHEN coalesce(start_time, '') = '' THEN TRY_CAST(last_updated_time AS TIMESTAMPTZ) ELSE TRY_CAST(start_time AS TIMESTAMPTZ) END AS s FROM latest WHERE status = 'RUNNING'),
r2 AS (SELECT *, CASE WHEN coalesce(last_heartbeat_time, '') = '' THEN s ELSE TRY_CAST(last_heartbeat_time AS TIMESTAMPTZ) END AS seen, epoch_us(TIMESTAMPTZ '2026-03-29 12:00:00+00') AS now_us FROM r),
r3 AS (SELECT *, CASE WHEN now_us - epoch_us(s) >= 86400000000 THEN 'EXPIRED' WHEN now_us - epoch_us(seen) >= 7200000000 THEN 'SILENT' END AS reason FROM r2)
SELECT run_id, job_id, job_type, start_time, last_heartbeat_time, CAST(trunc((now_us - epoch_us(seen)) / 1000000) AS BIGINT) AS silent_seconds, reason FROM r3 WHERE reason IS NOT NULL
