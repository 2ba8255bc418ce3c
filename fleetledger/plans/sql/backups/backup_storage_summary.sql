WITH timed AS (
    SELECT *, epoch(backup_finish_date - backup_start_date) AS spent
    FROM {{backup_sets}}
    WHERE backup_finish_date IS NOT NULL AND backup_size IS NOT NULL
)
SELECT server_name, date_trunc('week', backup_finish_date)::DATE AS week_start,
    CASE backup_type WHEN 1 THEN 'full' WHEN 2 THEN 'log' WHEN 5 THEN 'differential' ELSE 'other'
    END AS backup_kind,
    count(*) AS backup_sets, sum(backup_size) AS raw_bytes,
    sum(coalesce(compressed_backup_size, backup_size)) AS stored_bytes,
    raw_bytes / nullif(stored_bytes, 0) AS compression_ratio,
    sum(backup_size) FILTER (spent > 0) / sum(spent) FILTER (spent > 0) AS bytes_per_second
FROM timed
GROUP BY server_name, week_start, backup_kind
