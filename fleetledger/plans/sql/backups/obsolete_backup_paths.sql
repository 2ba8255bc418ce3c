WITH sets AS {{backup_sets}},
anchors AS (
    SELECT DISTINCT ON (server_name, database_name) *
    FROM sets
    WHERE is_usable AND backup_type = 1 AND is_copy_only IS NOT TRUE
        AND backup_finish_date <= TIMESTAMP '2024-01-17'
    ORDER BY backup_finish_date DESC, backup_set_guid DESC
), judged AS (
    SELECT s.backup_set_guid AS set_guid, s.backup_finish_date AS finish,
        s.backup_finish_date < a.backup_finish_date AND s.last_lsn <= a.first_lsn AS is_obsolete
    FROM sets s LEFT JOIN anchors a USING (server_name, database_name)
)
SELECT server_name, backup_path, count(DISTINCT set_guid) AS backup_sets,
    max(finish) AS newest_finish_time
FROM backup_headers LEFT JOIN judged ON set_guid = lower(backup_set_guid)
GROUP BY ALL
HAVING bool_and(is_obsolete IS TRUE)
