SELECT DISTINCT s.* REPLACE (lower(job_id_guid) AS job_id_guid),
    coalesce(category_name, '') AS job_category_name
FROM job_snapshot_archive s LEFT JOIN job_categories USING (server_name, category_id)
