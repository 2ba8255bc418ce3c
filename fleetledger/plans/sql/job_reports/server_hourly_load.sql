WITH run_hours AS (
    SELECT server_name, start_time, end_time,
        unnest(range(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS hour_start
    FROM {{runs}}
    WHERE duration_seconds > 0
), events AS (
    SELECT server_name, hour_start, unnest([1, -1]) AS change,
        unnest([greatest(start_time, hour_start), least(end_time, hour_start + INTERVAL 1 HOUR)])
            AS event_time
    FROM run_hours
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY server_name, hour_start ORDER BY event_time) AS active
    FROM events
)
SELECT server_name, hour_start, count(*) FILTER (change = 1) AS active_runs,
    sum(-change * date_sub('second', hour_start, event_time))::BIGINT AS busy_seconds,
    max(active)::BIGINT AS peak_concurrency
FROM levels
GROUP BY ALL
