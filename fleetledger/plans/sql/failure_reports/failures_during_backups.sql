WITH pairs AS (
    SELECT job_failure_id, f.server_name, job_id, backup_set_guid, database_name,
        greatest(job_start_time, backup_start_date) AS since,
        least(job_failure_time, backup_finish_date) AS until
    FROM failures f JOIN {{backup_sets}} s ON s.source_server = f.server_name
    WHERE backup_start_date <= backup_finish_date AND since <= until
)
SELECT DISTINCT ON (job_failure_id)
    job_failure_id, server_name, job_id, count(*) OVER (PARTITION BY job_failure_id) AS backup_sets,
    backup_set_guid, database_name, date_sub('second', since, until) AS overlap_seconds
FROM pairs
ORDER BY overlap_seconds DESC, backup_set_guid
