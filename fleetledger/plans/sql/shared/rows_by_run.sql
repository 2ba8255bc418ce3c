-- Each step and outcome row once, with the instance id of the outcome that closes its run.
SELECT *, min(CASE WHEN step_id = 0 THEN instance_id END) OVER (
    PARTITION BY server_name, job_id_guid ORDER BY instance_id DESC
) AS run_id
FROM {{decode_run_history}}
WHERE step_id >= 0
