SELECT job_id, server_name, 'Default Public Profile' AS profile_name,
    job_alert_send_email AS recipients, 'Failed Job Alert: ' || server_name AS subject,
    'html' AS body_format,
    concat(
        'At least one failure has occurred on ', server_name, ':<html><body><table border=1>',
        '<tr><th colspan="6" bgcolor="#F29C89" align="left">Total Failed Jobs: ',
        server_unsent_rows, '</th></tr><tr>',
        array_to_string(['<th bgcolor="#F29C89">' || heading || '</th>' FOR heading IN [
            'Job Name', 'Server Job Start Time', 'Server Job Failure Time', 'Failure Step Name',
            'Job Failure Message', 'Job Step Failure Message'
        ]], ''),
        '</tr>', rows_html, '</table></body></html>'
    ) AS body,
    failure_count, job_failure_ids
FROM jobs
JOIN {{collect_digest_rows}} d USING (job_id)
JOIN {{count_pending}} c USING (server_name)
