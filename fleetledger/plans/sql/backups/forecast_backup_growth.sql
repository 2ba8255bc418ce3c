WITH points AS (
    SELECT server_name, database_name,
        min(backup_size) OVER (PARTITION BY server_name, database_name) AS smallest,
        (backup_size - smallest)::DOUBLE AS y,
        epoch(backup_finish_date - TIMESTAMP '2024-01-31') / 86400 AS x
    FROM {{backup_sets}}
    WHERE is_usable AND backup_type = 1 AND backup_size IS NOT NULL
)
SELECT server_name, database_name, count(*) AS backup_sets,
    covar_pop(y, x) / var_pop(x) AS bytes_per_day,
    min(smallest) + avg(y) - bytes_per_day * avg(x) AS fitted_bytes_now,
    fitted_bytes_now + 30 * bytes_per_day AS forecast_bytes
FROM points
GROUP BY server_name, database_name
HAVING count(DISTINCT x) >= 3
