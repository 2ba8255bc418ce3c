SELECT job_id, server_name, job_alert_send_email,
    coalesce(job_alert_send_email, 'ops@example.com') AS recipients
FROM jobs
