SELECT DISTINCT ON (server_name, backup_path) server_name, backup_path, set_position, database_name
FROM backup_headers
ORDER BY set_position DESC
