SELECT 'not_null' AS rule, 'run_history' AS table_name, column_name, n_rows
FROM (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS([
            'run_date', 'run_time', 'step_name', 'sql_severity', 'sql_message_id',
            'retries_attempted'
        ])) AS '\0'
        FROM run_history
    ) ON COLUMNS(*) INTO NAME column_name VALUE n_rows
)
UNION ALL SELECT 'unique', 'jobs', 'job_id', count(*) - count(DISTINCT job_id) FROM jobs
UNION ALL SELECT 'unique', 'failures', 'job_failure_id',
    count(*) - count(DISTINCT job_failure_id) FROM failures
UNION ALL SELECT 'unique', 'run_history', 'instance_id',
    count(*) - count(DISTINCT (server_name, instance_id)) FROM run_history
UNION ALL SELECT 'unique', 'failures', 'instance_id',
    count(*) - count(DISTINCT (server_name, instance_id)) FROM failures
UNION ALL SELECT 'unique', 'job_snapshot', 'job_id_guid',
    count(*) - count(DISTINCT (server_name, lower(job_id_guid))) FROM job_snapshot
UNION ALL SELECT 'reference', 'failures', 'job_id', count(*)
    FROM failures ANTI JOIN jobs USING (job_id)
UNION ALL SELECT 'reference', 'run_history', 'job_id_guid', count(*)
    FROM {{read_run_history}} h ANTI JOIN {{stored_jobs}} j USING (server_name, job_id_guid)
UNION ALL SELECT 'reference', 'job_snapshot', 'category_id', count(category_id)
    FROM job_snapshot ANTI JOIN job_categories USING (server_name, category_id)
UNION ALL SELECT 'reference', 'backup_files', 'backup_path', count(*)
    FROM backup_files ANTI JOIN backup_headers USING (server_name, backup_path)
UNION ALL SELECT 'length', 'job_snapshot', 'job_name', count(*)
    FROM job_snapshot WHERE length(job_name) > 128
UNION ALL SELECT 'length', 'job_categories', 'category_name', count(*)
    FROM job_categories WHERE length(category_name) > 100
UNION ALL SELECT 'length', 'run_history', 'step_name', count(*)
    FROM run_history WHERE length(step_name) > 128
UNION ALL SELECT 'length', 'failures', 'job_failure_step_name', count(*)
    FROM failures WHERE length(job_failure_step_name) > 250
UNION ALL SELECT 'length', 'jobs', 'job_alert_send_email', count(*)
    FROM jobs WHERE length(job_alert_send_email) > 4000
UNION ALL SELECT 'length', 'backup_headers', 'database_name', count(*)
    FROM backup_headers WHERE length(database_name) > 50
UNION ALL SELECT 'length', 'backup_files', 'logical_name', count(*)
    FROM backup_files WHERE length(logical_name) > 128
