-- The job dimension as the library reads it.
SELECT server_name, lower(job_id_guid) AS job_id_guid, * EXCLUDE (server_name, job_id_guid)
FROM jobs
