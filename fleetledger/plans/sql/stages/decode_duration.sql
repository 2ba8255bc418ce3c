SELECT server_name, instance_id, run_duration, duration_seconds FROM {{decoded_history}}
