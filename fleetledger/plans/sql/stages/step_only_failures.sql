SELECT * FROM {{classify_failures}} WHERE failure_kind = 'step_only'
