SELECT * FROM job_audit_log WHERE delete_at > 1773532800 OR delete_at = 0
