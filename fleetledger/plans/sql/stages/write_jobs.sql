SELECT server_name, job_id_guid, row_number() OVER (ORDER BY server_name, job_id_guid) AS job_id,
    job_name, date_created AS job_create_datetime, date_modified AS job_last_modified_datetime,
    job_category_name, NULL::VARCHAR AS job_alert_send_sms, NULL::VARCHAR AS job_alert_send_email,
    NULL::VARCHAR AS job_alert_ticket_register, enabled AS is_enabled, false AS is_deleted
FROM {{read_job_catalog}}
