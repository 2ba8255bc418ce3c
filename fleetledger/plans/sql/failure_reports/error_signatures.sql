SELECT string_split_regex(job_step_failure_message, '[\r\n]')[1]
        .regexp_replace('''[^'']*''', '?', 'g').regexp_replace('[0-9]+', '#', 'g') AS signature,
    count(*) AS ledger_rows, count(DISTINCT job_id) AS job_count,
    count(DISTINCT server_name) AS server_count,
    min(job_failure_time) AS first_seen, max(job_failure_time) AS last_seen,
    min(job_failure_id) AS example_failure_id,
    min(job_failure_time) > TIMESTAMP '2024-01-30' AS is_new
FROM failures
WHERE job_step_failure_message <> ''
GROUP BY ALL
