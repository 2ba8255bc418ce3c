SELECT backup_set_guid, server_name, database_name, backup_path, set_position, backup_type,
    backup_finish_date, backup_size, first_lsn, last_lsn, stripes_found, stripes_expected, is_usable
FROM {{backup_sets}}
