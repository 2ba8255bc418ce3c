SELECT job_failure_id, job_id, job_failure_time, a.snapshot_at, a.job_name AS name_then,
    a.enabled AS enabled_then, a.category_id AS category_id_then, j.job_name AS name_now,
    a.job_name <> j.job_name AS renamed
FROM failures f
JOIN {{stored_jobs}} j USING (job_id)
ASOF LEFT JOIN {{enrich_category}} a
    ON a.server_name = j.server_name AND a.job_id_guid = j.job_id_guid
    AND f.job_failure_time >= a.snapshot_at
