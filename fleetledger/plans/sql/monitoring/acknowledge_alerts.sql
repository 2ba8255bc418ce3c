SELECT job_failure_id, f.server_name, job_id,
    CASE WHEN has_email_been_sent_to_operator THEN 'already_sent'
        WHEN job_alert_send_email IS NOT NULL THEN 'mailed'
        ELSE 'unrouted'
    END AS delivery,
    CASE WHEN delivery = 'mailed' THEN job_alert_send_email END AS recipients,
    has_email_been_sent_to_operator OR job_name IS NOT NULL AS sent_after,
    delivery <> 'unrouted' AS sent_after_careful
FROM failures f LEFT JOIN jobs USING (job_id)
