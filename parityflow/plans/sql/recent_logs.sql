SELECT ingest_time, log_group, log_stream, line FROM app_log_lines ORDER BY ingest_time DESC, log_group, log_stream, line LIMIT 50
