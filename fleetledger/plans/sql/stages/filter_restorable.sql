SELECT * FROM {{pick_backup_header}} WHERE database_name IS NOT NULL
