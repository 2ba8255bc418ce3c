WITH dated AS (
    SELECT server_name, job_id, job_failure_time::DATE AS failure_date FROM failures
), calendar AS (
    SELECT server_name,
        unnest(generate_series(min(failure_date), max(failure_date), INTERVAL 1 DAY))::DATE
            AS failure_date
    FROM dated
    GROUP BY server_name
), aged AS (
    SELECT c.*, d.job_id, c.failure_date - d.failure_date AS age
    FROM calendar c JOIN dated d USING (server_name)
)
SELECT server_name, failure_date,
    count(*) FILTER (age = 0) AS ledger_rows,
    count(DISTINCT job_id) FILTER (age = 0) AS failing_jobs,
    count(*) FILTER (age BETWEEN 0 AND 6) AS last_7_days,
    count(*) FILTER (age BETWEEN 7 AND 13) AS previous_7_days,
    last_7_days / nullif(previous_7_days, 0) AS week_ratio
FROM aged
GROUP BY server_name, failure_date
