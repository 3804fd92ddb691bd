WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY TRY_CAST(last_updated_time AS TIMESTAMPTZ) DESC NULLS LAST, last_updated_time DESC) AS rn
  FROM job_runs),
clusters AS (SELECT DISTINCT job_id, job_type, job_runner.config.cluster AS cluster FROM job_configs),
runs AS (
  SELECT c.cluster, TRY_CAST(r.start_time AS TIMESTAMPTZ)::TIMESTAMP AS start,
    CASE WHEN coalesce(r.end_time, '') = '' THEN TRY_CAST(r.start_time AS TIMESTAMPTZ)::TIMESTAMP + INTERVAL 24 HOUR
         ELSE TRY_CAST(r.end_time AS TIMESTAMPTZ)::TIMESTAMP END AS stop
  FROM latest r JOIN clusters c ON c.job_id = r.job_id AND c.job_type = r.job_type
  WHERE r.rn = 1 AND c.cluster IS NOT NULL),
days AS (
  SELECT cluster, start, stop, unnest(generate_series(date_trunc('day', start), stop - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
  FROM runs WHERE stop > start),
parts AS (SELECT cluster, day, greatest(start, day) AS start, least(stop, day + INTERVAL 1 DAY) AS stop FROM days),
events AS (
  SELECT cluster, day, instant, sum(n) AS n
  FROM (SELECT cluster, day, start AS instant, 1 AS n FROM parts UNION ALL SELECT cluster, day, stop, -1 FROM parts) GROUP BY ALL),
running AS (SELECT cluster, day, sum(n) OVER (PARTITION BY cluster, day ORDER BY instant) AS runs FROM events),
peaks AS (SELECT cluster, day, max(runs)::BIGINT AS peak_runs FROM running GROUP BY ALL),
hours AS (SELECT cluster, day, sum(epoch_us(stop) - epoch_us(start)) / 3.6e9 AS run_hours FROM parts GROUP BY ALL)
SELECT cluster, day::DATE AS day, peak_runs, run_hours FROM peaks JOIN hours USING (cluster, day)
