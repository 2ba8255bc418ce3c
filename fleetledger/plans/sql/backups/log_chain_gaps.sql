WITH logs AS (
    SELECT server_name, database_name, first_lsn, last_lsn, backup_finish_date
    FROM {{backup_sets}}
    WHERE is_usable AND backup_type = 2 AND first_lsn < last_lsn
)
SELECT server_name, database_name, a.last_lsn AS gap_from_lsn, min(b.first_lsn) AS gap_to_lsn,
    max(a.backup_finish_date) AS last_covered_time,
    first(b.backup_finish_date ORDER BY b.first_lsn, b.backup_finish_date) AS resumed_time
FROM logs a JOIN logs b USING (server_name, database_name)
WHERE b.last_lsn > a.last_lsn
GROUP BY ALL
HAVING gap_to_lsn > gap_from_lsn
