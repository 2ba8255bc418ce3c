SELECT server_name, count(*) AS server_unsent_rows FROM {{filter_pending}} GROUP BY ALL
