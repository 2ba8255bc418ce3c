WITH ledger AS (SELECT * FROM failures UNION ALL BY NAME SELECT * FROM {{monitor_failures}})
SELECT j.server_name,
    count(DISTINCT job_id) AS job_count,
    count(DISTINCT job_id) FILTER (is_deleted) AS deleted_jobs,
    count(job_failure_id) AS ledger_rows,
    0::BIGINT AS unsent_rows,
    count(DISTINCT job_id) FILTER (NOT has_email_been_sent_to_operator) AS messages,
    count(*) FILTER (NOT has_email_been_sent_to_operator) AS mailed_rows,
    mailed_rows AS distinct_mailed_rows
FROM {{sync_job_catalog}} j LEFT JOIN ledger USING (job_id)
GROUP BY j.server_name
