-- The incidents among rows that were collected within a day of their end.
WITH in_time AS (
    SELECT * FROM {{decoded_history}} WHERE collected_at <= end_time + INTERVAL 24 HOUR
), staged AS (
    SELECT * FROM {{staged_history}} s SEMI JOIN in_time USING (server_name, instance_id)
)
SELECT * FROM {{incidents_of_staged}}
