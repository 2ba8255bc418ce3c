SELECT DISTINCT ON (server_name, o.instance_id)
    server_name, o.instance_id AS outcome_instance_id, job_id_guid,
    s.instance_id AS step_instance_id, o.job_failure_time AS outcome_time,
    date_sub('second', s.job_failure_time, o.job_failure_time)::INT AS skew_seconds,
    s.job_failure_step_name
FROM {{job_only_failures}} o JOIN {{step_only_failures}} s USING (server_name, job_id_guid)
WHERE abs(date_sub('second', s.job_failure_time, o.job_failure_time)) <= 5
ORDER BY abs(skew_seconds), s.job_failure_time
