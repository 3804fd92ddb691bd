WITH RECURSIVE a AS (
  SELECT alert_id, throttle_key, requested_at, send_ok,
         row_number() OVER (PARTITION BY throttle_key ORDER BY requested_at, alert_id) AS n
  FROM alert_requests WHERE throttle_key IS NOT NULL),
walk(throttle_key, n, alert_id, requested_at, status, last_sent) AS (
  SELECT throttle_key, n, alert_id, requested_at,
         CASE WHEN send_ok THEN 'SENT' ELSE 'FAILED' END,
         CASE WHEN send_ok THEN requested_at END
  FROM a WHERE n = 1
  UNION ALL
  SELECT a.throttle_key, a.n, a.alert_id, a.requested_at,
         CASE WHEN w.last_sent IS NOT NULL AND a.requested_at < w.last_sent + INTERVAL 10 MINUTE THEN 'THROTTLED'
              WHEN a.send_ok THEN 'SENT' ELSE 'FAILED' END,
         CASE WHEN (w.last_sent IS NULL OR a.requested_at >= w.last_sent + INTERVAL 10 MINUTE) AND a.send_ok THEN a.requested_at
              ELSE w.last_sent END
  FROM walk w JOIN a ON a.throttle_key = w.throttle_key AND a.n = w.n + 1),
labelled AS (
  SELECT alert_id, throttle_key, requested_at, status FROM walk
  UNION ALL
  SELECT alert_id, throttle_key, requested_at, CASE WHEN send_ok THEN 'SENT' ELSE 'FAILED' END
  FROM alert_requests WHERE throttle_key IS NULL)
SELECT throttle_key, CAST(requested_at AS DATE) AS day, count(*) AS requested, count(*) FILTER (WHERE status = 'SENT') AS sent, count(*) FILTER (WHERE status = 'THROTTLED') AS throttled, count(*) FILTER (WHERE status = 'FAILED') AS failed FROM labelled GROUP BY ALL
