WITH known AS (
    SELECT server_name, lower(job_id_guid) AS job_id_guid, true AS is_known FROM jobs
    UNION
    SELECT server_name, lower(job_id_guid), true FROM job_snapshot
)
SELECT DISTINCT server_name, instance_id, job_id_guid, step_id, run_date, run_time,
    CASE WHEN start_time IS NULL THEN 'bad_time'
        WHEN step_name IS NULL OR sql_severity IS NULL OR sql_message_id IS NULL
            OR retries_attempted IS NULL THEN 'null_required'
        WHEN is_known IS NULL THEN 'unknown_job'
    END AS reason
FROM {{decoded_history}} h LEFT JOIN known USING (server_name, job_id_guid)
WHERE run_status = 0 AND reason IS NOT NULL
