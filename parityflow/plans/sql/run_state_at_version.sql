WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY TRY_CAST(last_updated_time AS TIMESTAMPTZ) DESC NULLS LAST, last_updated_time DESC) AS rn
    FROM job_runs) WHERE rn = 1),
vers AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY run_id, last_updated_time) AS rn FROM job_runs) WHERE rn = 1)
SELECT r.request_id, l.* FROM run_requests r JOIN latest l ON r.run_id = l.run_id WHERE coalesce(r.last_updated_time, '') = '' AND coalesce(r.run_id, '') <> ''
UNION ALL
SELECT r.request_id, v.* FROM run_requests r JOIN vers v ON r.run_id = v.run_id AND r.last_updated_time = v.last_updated_time WHERE coalesce(r.last_updated_time, '') <> '' AND coalesce(r.run_id, '') <> ''
