WITH details AS (
    SELECT *, date_trunc('month', job_failure_time)::DATE AS failure_month
    FROM {{join_failure_details}}
)
SELECT (3 - grouping(server_name) - grouping(job_category_name) - grouping(failure_month))::INT
        AS level,
    server_name, job_category_name, failure_month,
    count(*) AS ledger_rows, count(DISTINCT job_id) AS failing_jobs,
    count(*) FILTER (NOT has_email_been_sent_to_operator) AS unsent_rows,
    count(*) FILTER (job_failure_step_number = 0) AS job_only_rows,
    sum(greatest(date_sub('second', job_start_time, job_failure_time), 0))::BIGINT AS lost_seconds
FROM details
GROUP BY ROLLUP (server_name, job_category_name, failure_month)
HAVING count(*) > 0
