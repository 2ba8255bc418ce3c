WITH collected AS (SELECT * FROM failures UNION ALL BY NAME SELECT * FROM {{monitor_failures}}),
ledgers AS (
    SELECT 'before' AS stage, * FROM failures
    UNION ALL BY NAME SELECT 'collected' AS stage, * FROM collected
    UNION ALL BY NAME
    SELECT 'alerted' AS stage, * REPLACE (true AS has_email_been_sent_to_operator) FROM collected
), dimensions AS (
    SELECT 'before' AS stage, * FROM jobs
    UNION ALL BY NAME SELECT unnest(['collected', 'alerted']) AS stage, * FROM {{sync_job_catalog}}
)
SELECT stage,
    row_number() OVER (
        PARTITION BY stage ORDER BY job_start_time DESC, job_failure_time DESC, job_failure_id DESC
    ) AS row_no,
    j.server_name, job_name, job_category_name, is_enabled, is_deleted, job_failure_step_number,
    job_failure_step_name, job_start_time, job_failure_time, job_failure_message,
    job_step_failure_message, retries_attempted, has_email_been_sent_to_operator,
    count(*) FILTER (NOT has_email_been_sent_to_operator)
        OVER (PARTITION BY stage, j.server_name) AS server_unsent_rows
FROM ledgers JOIN dimensions j USING (stage, job_id)
