WITH retried AS (
    SELECT server_name, job_id_guid, step_id, run_id,
        arg_max(run_status, instance_id) AS result,
        count(*) FILTER (run_status = 2) AS retries,
        sum(greatest(duration_seconds, 0)) FILTER (run_status = 2) AS spent
    FROM {{rows_by_run}}
    WHERE step_id > 0
    GROUP BY ALL
    HAVING retries > 0
)
SELECT server_name, job_id_guid, step_id, count(*) AS retried_runs,
    count(*) FILTER (result = 1) AS rescued_runs, count(*) FILTER (result = 0) AS exhausted_runs,
    sum(retries)::BIGINT AS retry_rows, sum(spent)::BIGINT AS retry_seconds,
    rescued_runs / retried_runs AS rescue_rate
FROM retried
GROUP BY server_name, job_id_guid, step_id
