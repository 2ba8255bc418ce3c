WITH ledger AS (SELECT * FROM failures UNION ALL BY NAME SELECT * FROM {{monitor_failures}})
SELECT row_number() OVER (
        ORDER BY job_start_time DESC, job_failure_time DESC, job_failure_id DESC
    ) AS row_no,
    j.server_name, job_name, job_category_name, is_enabled, is_deleted, job_failure_step_number,
    job_failure_step_name, job_start_time, job_failure_time, job_failure_message,
    job_step_failure_message, retries_attempted, true AS has_email_been_sent_to_operator,
    NOT ledger.has_email_been_sent_to_operator AS mailed_now
FROM ledger JOIN {{sync_job_catalog}} j USING (job_id)
