SELECT DISTINCT server_name, instance_id, job_id_guid, step_id, run_status, job_status, start_time,
    duration_seconds, end_time, step_id = 0 AND start_time IS NOT NULL AS is_run
FROM {{decoded_history}}
