SELECT DISTINCT *, CAST(TRY_CAST(time AS TIMESTAMPTZ) AS DATE) AS log_date FROM job_audit_log
