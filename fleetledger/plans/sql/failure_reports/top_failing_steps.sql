WITH steps AS (
    SELECT server_name, job_id, job_name, job_failure_step_number, count(*) AS ledger_rows,
        max(job_failure_time) AS last_failure_time,
        last(job_failure_step_name ORDER BY job_failure_time, job_failure_id) AS last_step_name,
        last(job_step_failure_message ORDER BY job_failure_time, job_failure_id) AS last_message
    FROM {{join_failure_details}}
    WHERE job_failure_step_number > 0
    GROUP BY ALL
)
SELECT server_name,
    (row_number() OVER (server ORDER BY ledger_rows DESC, job_id, job_failure_step_number))::INT
        AS rank_no,
    job_id, job_name, job_failure_step_number, ledger_rows,
    ledger_rows / sum(ledger_rows) OVER server AS server_share,
    last_failure_time, last_step_name, last_message
FROM steps
WINDOW server AS (PARTITION BY server_name)
QUALIFY rank_no <= 5
