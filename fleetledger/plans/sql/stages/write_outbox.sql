SELECT *, TIMESTAMP '2024-01-31' AS written_at FROM {{render_digests}} WHERE recipients IS NOT NULL
