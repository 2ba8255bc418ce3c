-- The incidents among the rows of `staged`, which the enclosing statement defines.
WITH top_steps AS (
    SELECT * FROM staged
    WHERE job_failure_step_number > 0
    QUALIFY (job_failure_step_number, instance_id) = max((job_failure_step_number, instance_id))
        OVER (PARTITION BY server_name, job_id_guid, job_failure_time)
), outcomes AS (
    SELECT * FROM staged WHERE job_failure_step_number = 0
)
SELECT server_name, coalesce(o.instance_id, s.instance_id) AS incident_id, job_id_guid,
    coalesce(s.instance_id, o.instance_id) AS instance_id,
    coalesce(o.job_start_time, s.job_start_time) AS job_start_time, job_failure_time,
    coalesce(s.job_failure_step_number, 0) AS job_failure_step_number,
    coalesce(s.step_name, '') AS job_failure_step_name,
    coalesce(o.failure_message, '') AS job_failure_message,
    coalesce(s.failure_message, '') AS job_step_failure_message,
    coalesce(s.job_step_severity, -1) AS job_step_severity,
    coalesce(s.sql_message_id, -1) AS job_step_message_id,
    coalesce(s.retries_attempted, 0) AS retries_attempted,
    CASE WHEN s.instance_id IS NULL THEN 'job_only'
        WHEN o.instance_id IS NULL THEN 'step_only'
        ELSE 'step_caused'
    END AS failure_kind
FROM outcomes o FULL JOIN top_steps s USING (server_name, job_id_guid, job_failure_time)
