SELECT DISTINCT ON (server_name, job_id_guid, job_failure_time) *
FROM {{staged_history}}
WHERE job_failure_step_number > 0
ORDER BY job_failure_step_number DESC, instance_id DESC
