SELECT server_name, job_id_guid, job_name,
    count(instance_id) AS run_count,
    count(*) FILTER (run_status = 0) AS failed_runs,
    count(*) FILTER (run_status = 1) AS successful_runs,
    count(*) FILTER (run_status = 3) AS canceled_runs,
    failed_runs / nullif(failed_runs + successful_runs, 0) AS failure_rate,
    median(duration_seconds::DOUBLE) FILTER (run_status = 1) AS median_seconds,
    last(job_status ORDER BY end_time, instance_id) AS last_status,
    max(end_time) FILTER (run_status = 1) AS last_success_time
FROM {{read_job_catalog}} j LEFT JOIN {{runs}} r USING (server_name, job_id_guid)
GROUP BY server_name, job_id_guid, job_name
