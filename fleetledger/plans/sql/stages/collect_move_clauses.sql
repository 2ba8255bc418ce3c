SELECT server_name, backup_path, count(*) AS file_count,
    CASE WHEN bool_and(target_path IS NOT NULL) THEN string_agg(
        format(
            ', MOVE N''{}'' TO N''{}''',
            replace(logical_name, '''', ''''''), replace(target_path, '''', '''''')
        ),
        '' ORDER BY file_id
    ) END AS move_clauses
FROM {{relocate_files}}
GROUP BY ALL
