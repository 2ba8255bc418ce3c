SELECT server_name, backup_path, database_name,
    format(
        'RESTORE DATABASE [{}] FROM DISK = N''{}'' WITH REPLACE,STATS=2,RECOVERY',
        replace(database_name, ']', ']]'), replace(backup_path, '''', '''''')
    ) || if(file_count IS NULL, '', move_clauses) AS restore_command
FROM {{filter_restorable}} b LEFT JOIN {{collect_move_clauses}} m USING (server_name, backup_path)
