-- Each usable failed row of all time, once, in the ledger's terms.
SELECT DISTINCT server_name, job_id_guid, start_time AS job_start_time,
    end_time AS job_failure_time, coalesce(message, '') AS failure_message, instance_id,
    step_id AS job_failure_step_number, sql_severity AS job_step_severity, retries_attempted,
    step_name, sql_message_id
FROM {{decoded_history}}
WHERE run_status = 0 AND start_time IS NOT NULL AND step_name IS NOT NULL
    AND sql_severity IS NOT NULL AND sql_message_id IS NOT NULL AND retries_attempted IS NOT NULL
