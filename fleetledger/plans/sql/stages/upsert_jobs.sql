WITH live AS (
    SELECT server_name, job_id_guid, job_name, date_created AS job_create_datetime,
        date_modified AS job_last_modified_datetime, job_category_name, enabled AS is_enabled,
        false AS is_deleted
    FROM {{read_job_catalog}}
), winners AS (
    SELECT DISTINCT ON (server_name, job_id_guid) *
    FROM (SELECT * FROM {{stored_jobs}} UNION ALL BY NAME SELECT * FROM live)
    ORDER BY job_last_modified_datetime DESC, job_id NULLS LAST
)
SELECT server_name, job_id_guid,
    coalesce(j.job_id, (SELECT greatest(max(job_id), 0) FROM jobs) + row_number() OVER (
        PARTITION BY j.job_id ORDER BY server_name, job_id_guid
    )) AS job_id,
    w.job_name, w.job_create_datetime, w.job_last_modified_datetime, w.job_category_name,
    j.job_alert_send_sms, j.job_alert_send_email, j.job_alert_ticket_register,
    w.is_enabled, w.is_deleted
FROM winners w LEFT JOIN {{stored_jobs}} j USING (server_name, job_id_guid)
