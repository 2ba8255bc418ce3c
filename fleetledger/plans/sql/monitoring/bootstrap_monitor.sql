SELECT server_name, job_id_guid, job_id, job_name, job_category_name,
    count(*) FILTER (failure_kind = 'step_caused') AS step_caused,
    count(*) FILTER (failure_kind = 'job_only') AS job_only,
    count(*) FILTER (failure_kind = 'step_only') AS step_only,
    min(job_failure_time) AS first_failure_time,
    max(job_failure_time) AS last_failure_time
FROM {{write_jobs}} j LEFT JOIN {{classify_failures}} i USING (server_name, job_id_guid)
GROUP BY ALL
