SELECT DISTINCT * FROM {{read_run_history}}
