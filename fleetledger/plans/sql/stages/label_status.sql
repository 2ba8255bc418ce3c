SELECT server_name, instance_id, run_status, job_status FROM {{decoded_history}}
