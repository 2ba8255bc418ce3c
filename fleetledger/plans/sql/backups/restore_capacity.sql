WITH sized AS (
    SELECT server_name, coalesce(target_directory, '') AS directory, database_name, size_bytes,
        sum(coalesce(size_bytes, 0)) OVER (PARTITION BY server_name, directory, database_name)
            AS database_bytes
    FROM {{current_files}}
)
SELECT server_name, directory AS target_directory,
    count(DISTINCT database_name) AS database_count, count(*) AS file_count,
    count(*) - count(size_bytes) AS unsized_files, sum(coalesce(size_bytes, 0)) AS required_bytes,
    first(database_name ORDER BY database_bytes DESC, database_name) AS largest_database
FROM sized
GROUP BY ALL
