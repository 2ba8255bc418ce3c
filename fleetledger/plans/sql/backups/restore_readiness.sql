WITH chosen AS (
    SELECT DISTINCT ON (server_name, backup_path) *,
        count(DISTINCT set_position) OVER (PARTITION BY server_name, backup_path) AS set_count
    FROM backup_headers
    ORDER BY set_position DESC
), listed AS (
    SELECT server_name, backup_path, count(*) AS files, count(logical_name) AS named,
        count(target_directory) AS placed,
        count(*) FILTER (NOT regexp_matches(target_directory, '[/\\]$')) AS unseparated
    FROM {{relocate_files}}
    GROUP BY ALL
)
SELECT server_name, backup_path, chosen.database_name,
    [problem FOR problem IN [
        CASE WHEN set_count IS NULL THEN 'no_header' END,
        CASE WHEN set_count > 0 AND chosen.database_name IS NULL THEN 'no_database' END,
        CASE WHEN set_count > 1 THEN 'several_sets' END,
        CASE WHEN set_count > 0 AND backup_type IS DISTINCT FROM 1 THEN 'not_full' END,
        CASE WHEN is_damaged THEN 'damaged' END,
        CASE WHEN try_cast(
            regexp_extract(backup_path, '_[0-9]{1,2}[oO][fF]([0-9]{1,2})\.[a-zA-Z]+$', 1) AS INT
        ) > 1 THEN 'striped' END,
        CASE WHEN files IS NULL THEN 'no_files' END,
        CASE WHEN named < files THEN 'unnamed_file' END,
        CASE WHEN placed < files THEN 'no_directory' END,
        CASE WHEN unseparated > 0 THEN 'no_separator' END,
        CASE WHEN length(restore_command) > 4000 THEN 'too_long' END
    ] IF problem IS NOT NULL] AS problems,
    len(problems) = 0 AS is_ready
FROM chosen
FULL JOIN listed USING (server_name, backup_path)
LEFT JOIN {{uncut_verbatim_commands}} c USING (server_name, backup_path)
