WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY TRY_CAST(last_updated_time AS TIMESTAMPTZ) DESC NULLS LAST, last_updated_time DESC) AS rn
    FROM job_runs) WHERE rn = 1),
e AS (SELECT run_id, unnest(map_keys(custom_attributes)) AS attribute, unnest(map_values(custom_attributes)) AS value FROM latest WHERE custom_attributes IS NOT NULL)
SELECT attribute, count(*) AS runs, count(DISTINCT value) AS distinct_values FROM e GROUP BY attribute
