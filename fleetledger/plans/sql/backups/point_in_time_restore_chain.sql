WITH RECURSIVE sets AS (
    SELECT server_name, database_name, backup_set_guid, backup_type, backup_path, set_position,
        first_lsn, last_lsn, backup_finish_date, lower(differential_base_guid) AS base_guid,
        backup_finish_date <= TIMESTAMP '2024-01-27 12:00:00' AS is_in_time,
        backup_type = 2 AND backup_finish_date >= TIMESTAMP '2024-01-27 12:00:00' AS arrives
    FROM {{backup_sets}}
    WHERE is_usable
), chain AS (
    (
        SELECT DISTINCT ON (server_name, database_name) *, 1 AS step_no
        FROM sets
        WHERE backup_type = 1 AND is_in_time
        ORDER BY backup_finish_date DESC, backup_set_guid DESC
    )
    UNION ALL
    SELECT s.*, step_no + 1
    FROM chain c JOIN sets s ON s.server_name = c.server_name AND s.database_name = c.database_name
    WHERE NOT c.arrives AND (
        step_no = 1 AND s.backup_type = 5 AND s.is_in_time AND s.base_guid = c.backup_set_guid
        OR s.backup_type = 2 AND s.first_lsn <= c.last_lsn AND s.last_lsn > c.last_lsn
    )
    QUALIFY row_number() OVER (
        PARTITION BY s.server_name, s.database_name
        ORDER BY s.backup_type DESC,
            CASE WHEN s.backup_type = 5 THEN (s.backup_finish_date, s.backup_set_guid) END DESC,
            s.last_lsn DESC, s.backup_set_guid
    ) = 1
)
SELECT server_name, database_name, step_no, backup_set_guid, backup_type, backup_path,
    set_position, last_lsn, backup_finish_date,
    bool_or(arrives) OVER (PARTITION BY server_name, database_name) AS reaches_target
FROM chain
