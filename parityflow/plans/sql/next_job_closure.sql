WITH RECURSIVE cfg AS (SELECT DISTINCT job_id, job_type FROM job_configs),
edges AS (
  SELECT DISTINCT c.job_id, c.job_type, n.id AS dst_id, n.type AS dst_type
  FROM (SELECT job_id, job_type, unnest(next_jobs) AS n FROM job_configs WHERE next_jobs IS NOT NULL) c
  JOIN cfg d ON d.job_id = n.id AND d.job_type = n.type),
walk(job_id, job_type, reach_job_id, reach_job_type, depth) AS (
  SELECT job_id, job_type, dst_id, dst_type, 1 FROM edges
  UNION
  SELECT w.job_id, w.job_type, e.dst_id, e.dst_type, w.depth + 1
  FROM walk w JOIN edges e ON e.job_id = w.reach_job_id AND e.job_type = w.reach_job_type
  WHERE w.depth < (SELECT count(*) FROM cfg))
SELECT job_id, job_type, reach_job_id, reach_job_type, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY ALL
