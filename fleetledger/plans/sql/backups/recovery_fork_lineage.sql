WITH RECURSIVE mentions AS (
    SELECT lower(recovery_fork_id) AS fork_id, lower(first_recovery_fork_id) AS origin,
        lower(backup_set_guid) AS set_guid
    FROM backup_headers
), forks AS (
    SELECT fork_id, min(origin) FILTER (origin <> fork_id) AS parent_fork_id,
        count(DISTINCT set_guid) AS backup_sets
    FROM (SELECT fork_id FROM mentions UNION SELECT origin FROM mentions) f
    LEFT JOIN mentions USING (fork_id)
    WHERE fork_id IS NOT NULL
    GROUP BY fork_id
), descent AS (
    SELECT fork_id, fork_id AS root_fork_id, 0 AS depth FROM forks WHERE parent_fork_id IS NULL
    UNION ALL
    SELECT forks.fork_id, root_fork_id, depth + 1
    FROM descent JOIN forks ON forks.parent_fork_id = descent.fork_id
)
SELECT fork_id, parent_fork_id, root_fork_id, depth, backup_sets
FROM forks LEFT JOIN descent USING (fork_id)
