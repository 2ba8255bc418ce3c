SELECT server_name, instance_id, run_date, run_time, start_time FROM {{decoded_history}}
