SELECT *, CASE WHEN job_failure_step_number = 0 THEN 'outcome' ELSE 'step' END AS row_kind
FROM {{staged_history}}
WHERE job_failure_step_number >= 0
