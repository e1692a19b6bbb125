-- The copies that differ between the loaded and the merged table.
SELECT
    user_name, album_title, release_year, format, edition_year, country,
    CASE
        WHEN earlier.user_name IS NULL THEN 'INSERT'
        WHEN later.user_name IS NULL THEN 'DELETE'
        ELSE 'UPDATE' END AS operation,
    earlier.condition AS old_condition,
    later.condition AS new_condition
FROM catalog_owned AS earlier
FULL JOIN merged_owned AS later
    USING (user_name, album_title, release_year, format, edition_year, country)
WHERE operation <> 'UPDATE' OR old_condition IS DISTINCT FROM new_condition
