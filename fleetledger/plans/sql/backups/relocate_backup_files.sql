SELECT * EXCLUDE (physical_name, size_bytes) FROM {{relocate_files}}
