WITH starts AS (
    SELECT server_name, job_id_guid, start_time,
        date_sub('second', lag(start_time) OVER (
            PARTITION BY server_name, job_id_guid ORDER BY start_time
        ), start_time) AS gap
    FROM {{runs}}
    WHERE start_time <= TIMESTAMP '2024-01-31'
    GROUP BY server_name, job_id_guid, start_time
), activity AS (
    SELECT server_name, job_id_guid, count(*) AS n, max(start_time) AS last_start_time,
        date_sub('second', max(start_time), TIMESTAMP '2024-01-31') AS silent_seconds,
        median(gap::DOUBLE) AS usual_gap_seconds
    FROM starts
    GROUP BY ALL
)
SELECT server_name, job_id_guid, job_name,
    CASE WHEN n IS NULL THEN 'never_ran' ELSE 'overdue' END AS verdict,
    last_start_time, silent_seconds, usual_gap_seconds
FROM {{read_job_catalog}} j LEFT JOIN activity USING (server_name, job_id_guid)
WHERE enabled AND (n IS NULL OR n >= 3 AND silent_seconds > 3 * usual_gap_seconds)
