SELECT (SELECT greatest(max(job_failure_id), 0) FROM failures)
        + row_number() OVER (ORDER BY job_start_time, server_name, incident_id) AS job_failure_id,
    server_name, j.job_id, i.* EXCLUDE (server_name, incident_id),
    false AS has_email_been_sent_to_operator
FROM {{recent_incidents}} i
JOIN {{sync_job_catalog}} j USING (server_name, job_id_guid)
ANTI JOIN failures USING (server_name, instance_id)
