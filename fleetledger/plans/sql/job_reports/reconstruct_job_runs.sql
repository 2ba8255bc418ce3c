SELECT server_name, max(instance_id) AS last_instance_id, job_id_guid,
    run_id IS NOT NULL AS is_finished,
    max(job_status) FILTER (step_id = 0) AS job_status,
    max(start_time) FILTER (step_id = 0) AS start_time,
    max(end_time) FILTER (step_id = 0) AS end_time,
    count(*) FILTER (step_id > 0) AS step_rows,
    count(DISTINCT step_id) FILTER (step_id > 0) AS distinct_steps,
    count(*) FILTER (step_id > 0 AND run_status = 0) AS failed_steps,
    count(*) FILTER (step_id > 0 AND run_status = 2) AS retry_rows,
    min(step_id) FILTER (step_id > 0 AND run_status = 0) AS first_failed_step
FROM {{rows_by_run}}
GROUP BY server_name, job_id_guid, run_id
