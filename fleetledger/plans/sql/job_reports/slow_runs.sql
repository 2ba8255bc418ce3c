SELECT server_name, instance_id, job_id_guid, start_time, duration_seconds,
    (count(*) OVER baseline)::INT AS baseline_runs,
    median(duration_seconds::DOUBLE) OVER baseline AS baseline_seconds
FROM {{runs}}
WHERE run_status = 1 AND duration_seconds >= 0
WINDOW baseline AS (
    PARTITION BY server_name, job_id_guid ORDER BY start_time, instance_id
    ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
)
QUALIFY baseline_runs >= 5 AND duration_seconds >= 60 AND duration_seconds > 3 * baseline_seconds
