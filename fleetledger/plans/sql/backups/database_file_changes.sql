WITH fulls AS (
    SELECT server_name, database_name, backup_set_guid, backup_path,
        lag(backup_set_guid) OVER by_age AS previous_set_guid,
        lead(backup_set_guid) OVER by_age AS next_set_guid
    FROM {{backup_sets}} s SEMI JOIN backup_files USING (server_name, backup_path)
    WHERE is_usable AND backup_type = 1 AND set_position = 1
    WINDOW by_age AS (
        PARTITION BY server_name, database_name ORDER BY backup_finish_date, backup_set_guid
    )
), listed AS (
    SELECT DISTINCT fulls.*, file_id, logical_name, size_bytes
    FROM fulls JOIN backup_files USING (server_name, backup_path)
), compared AS (
    SELECT coalesce(n.backup_set_guid, o.next_set_guid) AS backup_set_guid,
        coalesce(n.file_id, o.file_id) AS file_id,
        CASE WHEN o.file_id IS NULL THEN 'added'
            WHEN n.file_id IS NULL THEN 'dropped'
            WHEN o.logical_name IS DISTINCT FROM n.logical_name THEN 'renamed'
            WHEN o.size_bytes IS DISTINCT FROM n.size_bytes THEN 'resized'
        END AS change_kind,
        o.logical_name AS old_name, n.logical_name AS new_name,
        o.size_bytes AS old_bytes, n.size_bytes AS new_bytes
    FROM listed o FULL JOIN listed n ON n.backup_set_guid = o.next_set_guid AND n.file_id = o.file_id
)
SELECT backup_set_guid, file_id, server_name, database_name, previous_set_guid, change_kind,
    old_name, new_name, old_bytes, new_bytes
FROM compared JOIN fulls USING (backup_set_guid)
WHERE previous_set_guid IS NOT NULL AND change_kind IS NOT NULL
