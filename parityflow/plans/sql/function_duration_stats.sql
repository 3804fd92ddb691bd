WITH p AS (
  SELECT log_group, log_stream, ingest_time, line,
    CASE WHEN regexp_full_match(line, 'START RequestId: (\S+) Version: (\S.*)', 's') THEN 'START'
         WHEN regexp_full_match(line, 'END RequestId: (\S+)', 's') THEN 'END'
         WHEN regexp_full_match(line, 'REPORT RequestId: (\S+)\t(.*)', 's') THEN 'REPORT'
         WHEN regexp_full_match(line, '\[([^\]\t]+)\]\t(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2}))\t(\S+)\t(.*)', 's') THEN 'LOG'
         ELSE 'OTHER' END AS type
  FROM app_log_lines),
parsed AS (
  SELECT log_group, log_stream, ingest_time, line, type,
    CASE WHEN type = 'LOG' THEN regexp_extract(line, '^\[([^\]\t]+)\]\t', 1) END AS level,
    CASE WHEN type = 'LOG' THEN TRY_CAST(regexp_extract(line, '^\[[^\]\t]+\]\t([^\t]+)\t', 1) AS TIMESTAMPTZ) END AS timestamp,
    CASE WHEN type IN ('START', 'END', 'REPORT') THEN regexp_extract(line, '^[A-Z]+ RequestId: (\S+)', 1)
         WHEN type = 'LOG' THEN regexp_extract(line, '^\[[^\]\t]+\]\t[^\t]+\t([^\t]+)\t', 1) END AS request_id,
    CASE WHEN type = 'LOG' THEN regexp_extract(line, '^\[[^\]\t]+\]\t[^\t]+\t[^\t]+\t(.*)$', 1, 's') ELSE line END AS message,
    CASE WHEN type = 'REPORT' THEN TRY_CAST(regexp_extract(line, '\tDuration: ([0-9.]+) ms', 1) AS DOUBLE) END AS duration_ms
  FROM p),
d AS (SELECT DISTINCT * FROM parsed WHERE request_id IS NOT NULL),
s AS (SELECT log_group, request_id, bool_or(type = 'START') AS has_start, bool_or(type = 'END') AS has_end, bool_or(type = 'REPORT') AS has_report,
  count(*) AS lines, count(*) FILTER (WHERE type = 'LOG' AND level = 'ERROR') AS error_lines, max(duration_ms) FILTER (WHERE type = 'REPORT') AS duration_ms,
  coalesce(bool_or(type = 'REPORT' AND contains(line, 'Init Duration:')), false) AS cold_start FROM d GROUP BY ALL)
SELECT log_group, count(*) AS invocations, avg(duration_ms) AS avg_duration_ms, max(duration_ms) AS max_duration_ms, count(*) FILTER (WHERE cold_start) AS cold_starts FROM s WHERE has_report GROUP BY log_group
