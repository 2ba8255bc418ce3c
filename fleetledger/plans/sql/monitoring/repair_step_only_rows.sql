SELECT DISTINCT ON (job_failure_id)
    job_failure_id, server_name, instance_id, f.job_start_time AS old_start_time,
    i.job_start_time, i.job_failure_message, has_email_been_sent_to_operator
FROM failures f JOIN {{step_caused_failures}} i USING (server_name, instance_id)
WHERE f.job_failure_step_number > 0 AND f.job_failure_message = '' AND i.job_failure_message <> ''
ORDER BY incident_id
