-- The first header row of each backup set, with what is known about the whole set.
WITH described AS (
    SELECT * REPLACE (lower(backup_set_guid) AS backup_set_guid),
        (count(DISTINCT backup_path) OVER whole_set)::INT AS stripes_found,
        coalesce(try_cast(
            regexp_extract(backup_path, '_[0-9]{1,2}[oO][fF]([0-9]{1,2})\.[a-zA-Z]+$', 1) AS INT
        ), 1) AS stripes_expected,
        coalesce(bool_or(is_damaged) OVER whole_set, false) AS any_damaged
    FROM backup_headers
    WHERE backup_set_guid IS NOT NULL
    WINDOW whole_set AS (PARTITION BY lower(backup_set_guid))
    QUALIFY row_number() OVER (whole_set ORDER BY server_name, backup_path, set_position) = 1
)
SELECT *,
    stripes_found >= stripes_expected AND NOT any_damaged AND database_name IS NOT NULL
        AND first_lsn IS NOT NULL AND last_lsn IS NOT NULL AND backup_finish_date IS NOT NULL
        AS is_usable
FROM described
