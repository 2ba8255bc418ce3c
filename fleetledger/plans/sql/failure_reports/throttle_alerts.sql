WITH RECURSIVE numbered AS (
    SELECT job_failure_id, job_id, job_failure_time,
        row_number() OVER (PARTITION BY job_id ORDER BY job_failure_time, job_failure_id) AS n,
        count(*) OVER (
            PARTITION BY job_id ORDER BY epoch_us(job_failure_time)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 3599999999 FOLLOWING
        ) AS last_silenced
    FROM failures
), alerts AS (
    SELECT *, 1::BIGINT AS alert_no FROM numbered WHERE n = 1
    UNION ALL
    SELECT numbered.*, alert_no + 1
    FROM alerts JOIN numbered
        ON numbered.job_id = alerts.job_id AND numbered.n = alerts.last_silenced + 1
)
SELECT job_failure_id, job_id, job_failure_time, alert_no, last_silenced - n AS suppressed_rows
FROM alerts
