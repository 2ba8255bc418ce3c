WITH compared AS (
    SELECT job_id, server_name, date_modified < job_last_modified_datetime AS went_backwards,
        unnest(['name', 'category', 'enabled', 'deleted']) AS attribute,
        unnest([j.job_name, j.job_category_name, is_enabled::VARCHAR, is_deleted::VARCHAR])
            AS stored_value,
        unnest([s.job_name, s.job_category_name, enabled::VARCHAR, 'false']) AS live_value
    FROM {{stored_jobs}} j JOIN {{read_job_catalog}} s USING (server_name, job_id_guid)
    WHERE date_modified <= job_last_modified_datetime
)
SELECT job_id, attribute, server_name, stored_value, live_value, went_backwards
FROM compared
WHERE stored_value <> live_value
