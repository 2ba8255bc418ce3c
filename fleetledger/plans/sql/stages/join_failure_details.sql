SELECT job_id, f.* EXCLUDE (job_id), job_name, job_category_name, is_enabled, is_deleted
FROM {{stored_failures}} f JOIN jobs USING (job_id)
