SELECT server_name, job_id_guid, i.* EXCLUDE (server_name, job_id_guid), job_id
FROM {{classify_failures}} i JOIN {{stored_jobs}} j USING (server_name, job_id_guid)
