WITH a AS (SELECT DISTINCT * FROM job_audit_log WHERE run_id <> '<missing>'),
f AS (SELECT run_id, stage, min(TRY_CAST(time AS TIMESTAMPTZ)) AS t FROM a GROUP BY ALL),
o AS (SELECT run_id, t AS origin FROM f WHERE stage = 'GetConfig')
SELECT f.stage, count(*) AS runs, avg((epoch_us(f.t) - epoch_us(o.origin)) / 1e6) AS avg_seconds
FROM f JOIN o ON o.run_id = f.run_id GROUP BY f.stage
