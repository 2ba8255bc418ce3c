-- Every history row, copies included, with a lower-case GUID and decoded times.
WITH started AS (
    SELECT * REPLACE (lower(job_id_guid) AS job_id_guid),
        CASE WHEN run_date BETWEEN 17530101 AND 99991231 AND run_time BETWEEN 0 AND 235959
            THEN try_strptime(run_date::VARCHAR, '%Y%m%d')
                + to_seconds(run_time // 10000 * 3600 + run_time // 100 % 100 * 60 + run_time % 100)
        END AS start_time,
        run_duration::BIGINT // 10000 * 3600 + run_duration // 100 % 100 * 60 + run_duration % 100
            AS duration_seconds
    FROM run_history
)
SELECT *,
    start_time + to_seconds(coalesce(duration_seconds, 0)) AS end_time,
    CASE WHEN run_status BETWEEN 0 AND 3
        THEN ['Failure', 'Success', 'Retry', 'Canceled'][run_status + 1]
        ELSE 'Unknown'
    END AS job_status
FROM started
