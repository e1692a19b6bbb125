-- The copies that are present after the change log.
SELECT
    user_name, album_title, release_year, format, edition_year, country, condition,
    change_id AS last_change_id
FROM copy_timeline
WHERE operation <> 'DELETE' AND next_changed_at IS NULL
