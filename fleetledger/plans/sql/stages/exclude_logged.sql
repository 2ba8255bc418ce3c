SELECT server_name, instance_id, i.* EXCLUDE (server_name, instance_id)
FROM {{classify_failures}} i ANTI JOIN failures USING (server_name, instance_id)
