SELECT * REPLACE (
    lower(binding_id) AS binding_id,
    lower(recovery_fork_id) AS recovery_fork_id,
    lower(family_guid) AS family_guid,
    lower(first_recovery_fork_id) AS first_recovery_fork_id,
    lower(differential_base_guid) AS differential_base_guid,
    lower(backup_set_guid) AS backup_set_guid
)
FROM backup_headers
