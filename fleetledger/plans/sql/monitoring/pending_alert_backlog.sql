SELECT job_id, server_name, job_name,
    coalesce(job_alert_send_email, 'ops@example.com') AS recipients,
    job_alert_send_email IS NULL AS uses_default,
    count(*) AS unsent_rows, server_unsent_rows, min(job_failure_time) AS oldest_failure_time
FROM failures JOIN jobs USING (job_id, server_name) JOIN {{count_pending}} c USING (server_name)
WHERE NOT has_email_been_sent_to_operator
GROUP BY ALL
