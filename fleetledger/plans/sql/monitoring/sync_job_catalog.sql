SELECT j.* REPLACE (
    j.is_enabled AND live.job_name IS NOT NULL AS is_enabled,
    j.is_deleted OR live.job_name IS NULL AS is_deleted
)
FROM {{upsert_jobs}} j LEFT JOIN {{read_job_catalog}} live USING (server_name, job_id_guid)
