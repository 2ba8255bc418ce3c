WITH edits AS (
    SELECT DISTINCT server_name, lower(job_id_guid) AS job_id_guid, date_modified
    FROM (SELECT * FROM job_snapshot UNION ALL BY NAME SELECT * FROM job_snapshot_archive)
    WHERE date_modified > date_created
)
SELECT server_name, job_id_guid, date_modified,
    count(*) FILTER (start_time < date_modified) AS runs_before,
    count(*) FILTER (start_time < date_modified AND run_status = 0) AS failed_before,
    count(*) FILTER (start_time >= date_modified) AS runs_after,
    count(*) FILTER (start_time >= date_modified AND run_status = 0) AS failed_after,
    failed_before / runs_before AS rate_before, failed_after / runs_after AS rate_after
FROM edits JOIN {{runs}} r USING (server_name, job_id_guid)
WHERE run_status IN (0, 1) AND start_time >= date_modified - INTERVAL 7 DAY
    AND start_time < date_modified + INTERVAL 7 DAY
GROUP BY server_name, job_id_guid, date_modified
HAVING runs_before > 0 AND runs_after > 0
