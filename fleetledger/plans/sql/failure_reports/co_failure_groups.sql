WITH RECURSIVE links AS (
    SELECT unnest([job_id_a, job_id_b]) AS job_id, unnest([job_id_b, job_id_a]) AS other
    FROM {{co_failing_job_pairs}}
), reach AS (
    SELECT job_id, job_id AS other FROM links
    UNION
    SELECT reach.job_id, links.other FROM reach JOIN links ON links.job_id = reach.other
), logged AS (
    SELECT job_id AS other, count(*) AS ledger_rows FROM failures GROUP BY ALL
), degrees AS (
    SELECT job_id, count(*) AS linked_jobs FROM links GROUP BY ALL
)
SELECT job_id, min(other) AS group_id, count(*) AS group_size, linked_jobs,
    sum(ledger_rows)::BIGINT AS group_ledger_rows
FROM reach JOIN logged USING (other) JOIN degrees USING (job_id)
GROUP BY ALL
