WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY server_name, job_id_guid ORDER BY collected_at, instance_id
    ) AS n
    FROM (SELECT DISTINCT * FROM {{read_run_history}} WHERE step_id = 0 AND run_status IN (0, 1))
), streaks AS (
    SELECT *, n - 1 - coalesce(max(n) FILTER (run_status = 1) OVER (
        PARTITION BY server_name, job_id_guid ORDER BY n
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS failures_before
    FROM numbered
)
SELECT server_name, instance_id, job_id_guid, collected_at,
    CASE WHEN run_status = 0 THEN 'down' ELSE 'up' END AS new_state,
    CASE WHEN run_status = 0 THEN 3 ELSE failures_before END AS failed_runs
FROM streaks
WHERE run_status = 0 AND failures_before = 2 OR run_status = 1 AND failures_before >= 3
