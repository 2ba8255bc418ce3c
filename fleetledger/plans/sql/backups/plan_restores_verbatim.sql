SELECT * REPLACE (substring(restore_command, 1, 4000) AS restore_command)
FROM {{uncut_verbatim_commands}}
