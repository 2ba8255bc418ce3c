SELECT server_name, instance_id, start_time, duration_seconds, end_time FROM {{decoded_history}}
