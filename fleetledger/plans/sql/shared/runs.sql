-- Each outcome row that has a start time, once.
SELECT DISTINCT * FROM {{decoded_history}} WHERE step_id = 0 AND start_time IS NOT NULL
