WITH shown AS (
    SELECT job_failure_id, [
        format('{} {:>2} {} {:>7}', strftime(t, '%b'), day(t), year(t), strftime(t, '%-I:%M%p'))
        FOR t IN [job_start_time, job_failure_time]
    ] AS texts
    FROM failures
)
SELECT job_failure_id, texts[1] AS start_text, texts[2] AS failure_text FROM shown
