SELECT * FROM job_runs WHERE NOT (delete_at > 0 AND delete_at <= 1773532800) OR delete_at IS NULL
