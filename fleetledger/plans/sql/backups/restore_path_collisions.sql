SELECT server_name, lower(target_path) AS target_path, count(*) AS file_count,
    list_sort(list(DISTINCT database_name)) AS database_names
FROM {{current_files}}
WHERE target_path IS NOT NULL
GROUP BY ALL
HAVING file_count >= 2
