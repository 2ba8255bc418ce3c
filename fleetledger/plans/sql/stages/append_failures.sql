SELECT * FROM {{stored_failures}}
UNION ALL BY NAME
SELECT job_failure_id, i.* EXCLUDE (job_id_guid, incident_id),
    false AS has_email_been_sent_to_operator, TIMESTAMP '2024-01-31' AS logged_at
FROM {{attach_job_key}} i JOIN {{assign_keys}} k USING (server_name, incident_id)
