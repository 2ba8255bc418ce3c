WITH split AS (
    SELECT job_id, server_name, [
        lower(trim(piece, ' '))
        FOR piece IN string_split(coalesce(job_alert_send_email, 'ops@example.com'), ';')
        IF trim(piece, ' ') <> ''
    ] AS addresses
    FROM jobs
), routed AS (
    SELECT DISTINCT job_id, server_name,
        unnest(CASE WHEN len(addresses) = 0 THEN [''] ELSE addresses END) AS address
    FROM split
)
SELECT address, count(DISTINCT job_id) AS job_count, count(DISTINCT r.server_name) AS server_count,
    count(DISTINCT f.job_id) AS failing_jobs, count(job_failure_id) AS ledger_rows,
    count(*) FILTER (NOT has_email_been_sent_to_operator) AS unsent_rows
FROM routed r LEFT JOIN failures f USING (job_id)
GROUP BY address
