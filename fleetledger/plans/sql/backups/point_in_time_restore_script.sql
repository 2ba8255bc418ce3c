WITH stripes AS (
    SELECT DISTINCT lower(backup_set_guid) AS backup_set_guid,
        'DISK = N''' || replace(backup_path, '''', '''''') || '''' AS device
    FROM backup_headers
), media AS (
    SELECT backup_set_guid, count(*) AS stripes, string_agg(device, ', ' ORDER BY device) AS devices
    FROM stripes
    GROUP BY ALL
), steps AS (
    SELECT *,
        min(CASE
            WHEN backup_type = 1 AND set_position <> 1 THEN 'not_first_set'
            WHEN backup_type = 1 AND file_count IS NULL THEN 'no_file_list'
            WHEN backup_type = 1 AND move_clauses IS NULL THEN 'unplaceable_file'
            WHEN stripes > 64 THEN 'too_many_stripes'
        END) OVER (PARTITION BY server_name, database_name) AS problem
    FROM {{point_in_time_restore_chain}} c
    JOIN media USING (backup_set_guid)
    LEFT JOIN {{collect_move_clauses}} m USING (server_name, backup_path)
)
SELECT server_name, database_name, step_no,
    format(
        'RESTORE {} [{}] FROM {} WITH FILE = {}, ',
        if(backup_type = 2, 'LOG', 'DATABASE'), replace(database_name, ']', ']]'), devices,
        set_position
    ) || CASE
        WHEN problem IS NOT NULL THEN NULL
        WHEN backup_type = 1 THEN 'REPLACE, NORECOVERY' || move_clauses
        WHEN backup_type = 2 AND backup_finish_date >= TIMESTAMP '2024-01-27 12:00:00'
            THEN 'STOPAT = N''2024-01-27T12:00:00.000'', RECOVERY'
        ELSE 'NORECOVERY'
    END AS statement,
    reaches_target, problem
FROM steps
