SELECT * FROM {{classify_failures}} WHERE failure_kind = 'job_only'
