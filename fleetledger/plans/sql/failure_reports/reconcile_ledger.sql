WITH expected AS (
    SELECT server_name, instance_id, count(*) AS n FROM {{classify_failures}} GROUP BY ALL
), logged AS (
    SELECT server_name, instance_id, count(*) AS n FROM failures GROUP BY ALL
)
SELECT DISTINCT server_name, instance_id, lower(job_id_guid) AS job_id_guid,
    coalesce(expected.n, 0) AS expected_rows, coalesce(logged.n, 0) AS logged_rows,
    CASE WHEN logged.n IS NULL THEN 'missing'
        WHEN expected.n IS NULL THEN 'unexpected'
        ELSE 'count_differs'
    END AS verdict
FROM run_history
LEFT JOIN expected USING (server_name, instance_id)
LEFT JOIN logged USING (server_name, instance_id)
WHERE expected.n IS DISTINCT FROM logged.n
