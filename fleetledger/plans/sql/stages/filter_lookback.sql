SELECT * EXCLUDE (duration_seconds, end_time, job_status)
FROM {{decoded_history}}
WHERE start_time > TIMESTAMP '2024-01-30'
