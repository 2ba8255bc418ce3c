-- The ledger as the library reads it.
SELECT * REPLACE (job_failure_step_number::INT AS job_failure_step_number) FROM failures
