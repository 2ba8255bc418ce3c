-- The relocated files of each database's newest usable full set.
WITH newest AS (
    SELECT DISTINCT ON (server_name, database_name) server_name, database_name, backup_path
    FROM {{backup_sets}}
    WHERE is_usable AND backup_type = 1
    ORDER BY backup_finish_date DESC, backup_set_guid DESC
)
SELECT * FROM newest JOIN {{relocate_files}} f USING (server_name, backup_path)
