SELECT s.server_name, s.instance_id, s.job_id_guid, job_failure_step_number, job_failure_step_name,
    o.instance_id AS outcome_instance_id, o.job_status AS outcome_status,
    coalesce(o.job_status = 'Success', false) AS is_masked
FROM {{step_only_failures}} s
ASOF LEFT JOIN (SELECT * FROM {{decode_run_history}} WHERE step_id = 0) o
    ON s.server_name = o.server_name AND s.job_id_guid = o.job_id_guid
    AND s.instance_id < o.instance_id
