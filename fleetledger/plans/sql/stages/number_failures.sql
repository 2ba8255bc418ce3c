SELECT job_failure_id, job_start_time, job_failure_time, row_number() OVER (
    ORDER BY job_start_time DESC, job_failure_time DESC, job_failure_id DESC
) AS row_no
FROM failures SEMI JOIN jobs USING (job_id)
