WITH failed AS (
    SELECT *, unnest([60, 720, 1440]) AS poll_minutes
    FROM (SELECT DISTINCT * FROM {{decoded_history}} WHERE run_status = 0 AND start_time IS NOT NULL)
), judged AS (
    SELECT server_name, poll_minutes, to_minutes(poll_minutes) AS step,
        start_time + INTERVAL 1 DAY <= time_bucket(step, collected_at - INTERVAL 1 MICROSECOND) + step
            AS missed,
        start_time + INTERVAL 1 DAY <= time_bucket(step, end_time - INTERVAL 1 MICROSECOND) + step
            AS missed_anyway
    FROM failed
)
SELECT server_name, poll_minutes, count(*) AS failed_rows, count(*) FILTER (missed) AS missed_rows,
    count(*) FILTER (missed AND missed_anyway) AS missed_long,
    count(*) FILTER (missed AND NOT missed_anyway) AS missed_late
FROM judged
GROUP BY ALL
