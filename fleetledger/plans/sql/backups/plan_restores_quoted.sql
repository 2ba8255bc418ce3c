SELECT * FROM {{render_restore_commands}}
