SELECT (SELECT greatest(max(job_failure_id), 0) FROM failures)
        + row_number() OVER (ORDER BY job_start_time, server_name, incident_id) AS job_failure_id,
    server_name, incident_id, job_start_time
FROM {{attach_job_key}} i ANTI JOIN failures USING (server_name, instance_id)
