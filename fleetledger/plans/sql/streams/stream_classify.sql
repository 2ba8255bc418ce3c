-- Incidents close after a day's wait and 15 minutes for rows that arrive out of order.
SELECT * FROM {{timely_incidents}}
WHERE job_failure_time + INTERVAL '24 hours 15 minutes'
    <= (SELECT max(collected_at) FROM run_history)
