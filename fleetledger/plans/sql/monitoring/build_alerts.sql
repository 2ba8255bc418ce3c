SELECT * REPLACE (coalesce(recipients, 'ops@example.com') AS recipients) FROM {{render_digests}}
