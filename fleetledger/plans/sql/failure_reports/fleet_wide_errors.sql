WITH hourly AS (
    SELECT sql_message_id, date_trunc('hour', end_time) AS hour_start,
        count(DISTINCT server_name) AS server_count,
        count(DISTINCT (server_name, job_id_guid)) AS job_count,
        count(DISTINCT (server_name, instance_id)) AS failed_steps
    FROM {{decoded_history}}
    WHERE run_status = 0 AND step_id > 0 AND sql_message_id > 0 AND end_time IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT h.*, coalesce(sum(p.server_count), 0) AS earlier
    FROM hourly h LEFT JOIN hourly p
        ON p.sql_message_id = h.sql_message_id AND hour(p.hour_start) = hour(h.hour_start)
        AND p.hour_start < h.hour_start AND p.hour_start >= h.hour_start - INTERVAL 7 DAY
    GROUP BY ALL
)
SELECT * EXCLUDE (earlier), earlier / 7 AS usual_servers
FROM compared
WHERE server_count >= 2 AND 7 * server_count >= 3 * earlier
