-- Verbatim restore commands before they are cut to length.
WITH moves AS (
    SELECT server_name, backup_path, bool_and(target_path IS NOT NULL) AS is_complete,
        string_agg(
            format(', MOVE N''{}'' TO N''{}''', logical_name,
                regexp_replace(target_path, '\.ndf$', '.ndf ')),
            '' ORDER BY file_id
        ) AS clauses
    FROM {{relocate_files}}
    GROUP BY ALL
)
SELECT server_name, backup_path, database_name,
    CASE WHEN coalesce(is_complete, true) THEN format(
        'RESTORE DATABASE {} FROM DISK = N''{}'' WITH REPLACE,STATS=2,RECOVERY{}',
        database_name, backup_path, coalesce(clauses, '')
    ) END AS restore_command
FROM {{filter_restorable}} b LEFT JOIN moves USING (server_name, backup_path)
