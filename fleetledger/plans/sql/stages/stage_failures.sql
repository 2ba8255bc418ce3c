SELECT * FROM {{staged_history}} WHERE job_start_time > TIMESTAMP '2024-01-30'
