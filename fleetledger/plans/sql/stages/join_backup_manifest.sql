SELECT * EXCLUDE (set_position)
FROM {{filter_restorable}} b LEFT JOIN {{relocate_backup_files}} f USING (server_name, backup_path)
