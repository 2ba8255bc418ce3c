WITH ordered AS (
    SELECT *, lead(end_time) OVER timeline AS next_end,
        row_number() OVER timeline - row_number() OVER (
            PARTITION BY server_name, job_id_guid, run_status ORDER BY end_time, instance_id
        ) AS island
    FROM {{runs}}
    WHERE run_status IN (0, 1)
    WINDOW timeline AS (PARTITION BY server_name, job_id_guid ORDER BY end_time, instance_id)
)
SELECT server_name, first(instance_id ORDER BY end_time, instance_id) AS first_instance_id,
    job_id_guid, min(end_time) AS first_failure_time, max(end_time) AS last_failure_time,
    count(*) AS failed_runs, last(next_end ORDER BY end_time, instance_id) AS recovered_time,
    date_sub('second', first_failure_time, recovered_time) AS recovery_seconds
FROM ordered
WHERE run_status = 0
GROUP BY server_name, job_id_guid, island
