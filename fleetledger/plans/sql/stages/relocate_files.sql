SELECT DISTINCT server_name, backup_path, file_id, logical_name, file_type, physical_name,
    size_bytes,
    if(file_type = 'L', default_log_path, default_data_path) AS target_directory,
    target_directory || logical_name
        || if(file_type = 'D' AND file_id = 1, '.mdf', if(file_type = 'L', '.ldf', '.ndf'))
        AS target_path
FROM backup_files LEFT JOIN servers USING (server_name)
