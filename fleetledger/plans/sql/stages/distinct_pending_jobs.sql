SELECT job_id, server_name, job_name, job_alert_send_email
FROM jobs SEMI JOIN {{filter_pending}} f USING (job_id)
