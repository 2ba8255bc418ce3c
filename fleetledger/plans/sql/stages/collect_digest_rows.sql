SELECT job_id, count(*) AS failure_count,
    list(job_failure_id ORDER BY job_failure_time, instance_id, job_failure_id) AS job_failure_ids,
    string_agg(row_html, '' ORDER BY job_failure_time, instance_id, job_failure_id) AS rows_html
FROM failures JOIN {{render_failure_rows}} r USING (job_failure_id, job_id)
GROUP BY job_id
