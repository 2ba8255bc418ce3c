WITH sightings AS (
    SELECT DISTINCT server_name, lower(job_id_guid) AS job_id_guid, job_name, enabled, category_id,
        snapshot_at, dense_rank() OVER (PARTITION BY server_name ORDER BY snapshot_at) AS n
    FROM job_snapshot_archive
), islands AS (
    SELECT *, n - row_number() OVER (
        PARTITION BY server_name, job_id_guid, job_name, enabled, category_id ORDER BY n
    ) AS island
    FROM sightings
), versions AS (
    SELECT server_name, job_id_guid, job_name, enabled, category_id, island,
        min(snapshot_at) AS valid_from, max(n) + 1 AS n
    FROM islands
    GROUP BY ALL
)
SELECT server_name, job_id_guid,
    (row_number() OVER (PARTITION BY server_name, job_id_guid ORDER BY valid_from))::INT
        AS version_no,
    v.job_name, v.enabled, v.category_id, valid_from, s.snapshot_at AS valid_to,
    CASE WHEN successor.job_name IS NOT NULL THEN 'changed'
        WHEN s.snapshot_at IS NOT NULL THEN 'removed'
    END AS ended_by
FROM versions v
LEFT JOIN (SELECT DISTINCT server_name, n, snapshot_at FROM sightings) s USING (server_name, n)
LEFT JOIN sightings successor USING (server_name, job_id_guid, n)
