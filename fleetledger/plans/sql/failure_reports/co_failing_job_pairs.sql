WITH failing AS (
    SELECT *, count(*) OVER (PARTITION BY job_id) AS hours
    FROM (SELECT DISTINCT server_name, job_id, date_trunc('hour', job_failure_time) AS h FROM failures)
)
SELECT server_name, a.job_id AS job_id_a, b.job_id AS job_id_b,
    a.hours AS hours_a, b.hours AS hours_b, count(*) AS shared_hours,
    count(*) / (a.hours + b.hours - count(*)) AS overlap
FROM failing a JOIN failing b USING (server_name, h)
WHERE a.job_id < b.job_id
GROUP BY server_name, a.job_id, b.job_id, a.hours, b.hours
HAVING shared_hours >= 3 AND overlap >= 0.25
