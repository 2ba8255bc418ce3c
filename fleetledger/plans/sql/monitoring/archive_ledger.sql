SELECT CASE WHEN has_email_been_sent_to_operator AND job_failure_time < TIMESTAMP '2024-01-01'
        THEN 'archive' ELSE 'live' END AS store,
    date_trunc('month', job_failure_time)::DATE AS failure_month,
    count(*) AS ledger_rows,
    count(*) FILTER (NOT has_email_been_sent_to_operator) AS unsent_rows,
    count(DISTINCT job_id) AS job_count,
    min(job_failure_id) AS min_failure_id,
    max(job_failure_id) AS max_failure_id
FROM failures
GROUP BY ALL
