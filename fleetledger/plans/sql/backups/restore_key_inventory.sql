WITH needed AS (
    SELECT server_name, backup_path, 'backup' AS key_use,
        lower(hex(encryptor_thumbprint)) AS thumbprint
    FROM backup_headers
    UNION
    SELECT server_name, backup_path, 'database', lower(hex(tde_thumbprint)) FROM backup_files
)
SELECT server_name, key_use, thumbprint, count(DISTINCT backup_path) AS backup_count,
    max(backup_finish_date) AS last_backup_time,
    count(DISTINCT server_name) OVER (PARTITION BY thumbprint) AS fleet_servers
FROM needed LEFT JOIN backup_headers USING (server_name, backup_path)
WHERE thumbprint IS NOT NULL
GROUP BY server_name, key_use, thumbprint
