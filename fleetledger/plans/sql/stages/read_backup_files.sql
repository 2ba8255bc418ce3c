SELECT * REPLACE (
    lower(unique_id) AS unique_id,
    lower(log_group_guid) AS log_group_guid,
    lower(differential_base_guid) AS differential_base_guid
)
FROM backup_files
