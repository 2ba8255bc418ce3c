SELECT * FROM {{read_run_history}} WHERE run_status = 0
