SELECT job_failure_id, job_id, start_text, failure_text,
    '<tr>' || array_to_string([
        '<td valign="top">'
            || cell.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                .replace(chr(13), '&#x0D;')
            || '</td>'
        FOR cell IN [
            substring(job_name, 1, 100), start_text, failure_text, job_failure_step_name,
            job_failure_message, job_step_failure_message
        ]
    ], '') || '</tr>' AS row_html
FROM failures JOIN jobs USING (job_id) JOIN {{format_alert_times}} t USING (job_failure_id)
WHERE NOT has_email_been_sent_to_operator
