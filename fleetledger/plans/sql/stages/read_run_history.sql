SELECT * REPLACE (lower(job_id_guid) AS job_id_guid) FROM run_history
