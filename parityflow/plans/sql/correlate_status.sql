WITH e AS (
  SELECT DISTINCT correlation_id, ts, status FROM status_events
  WHERE ts IS NOT NULL AND status IN ('STARTED', 'COMPLETED', 'FAILED')),
f AS (
  SELECT correlation_id, status, ts, row_number() OVER (PARTITION BY correlation_id ORDER BY ts DESC, (status = 'FAILED') DESC) AS rn
  FROM e WHERE status <> 'STARTED'),
s AS (SELECT correlation_id, min(ts) FILTER (WHERE status = 'STARTED') AS start_ts FROM e GROUP BY correlation_id)
SELECT s.correlation_id, coalesce(f.status, 'STARTED') AS status, s.start_ts, f.ts AS end_ts
FROM s LEFT JOIN f ON f.correlation_id = s.correlation_id AND f.rn = 1
