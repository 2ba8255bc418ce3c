WITH marked AS (
    SELECT *, job_failure_time > lag(job_failure_time) OVER (
        PARTITION BY server_name ORDER BY job_failure_time
    ) + INTERVAL 1800 SECOND AS after_gap
    FROM failures
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (
        PARTITION BY server_name ORDER BY job_failure_time
    ) AS burst
    FROM marked
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY server_name, burst, job_step_message_id) AS error_rows
    FROM numbered
)
SELECT server_name, min(job_failure_time) AS burst_start, max(job_failure_time) AS burst_end,
    count(*) AS ledger_rows, count(DISTINCT job_id) AS job_count,
    first(job_id ORDER BY job_failure_time, job_failure_id) AS first_job_id,
    first(job_step_message_id ORDER BY error_rows DESC, job_step_message_id)
        FILTER (job_step_message_id > 0) AS main_error
FROM counted
GROUP BY server_name, burst
HAVING job_count >= 2
