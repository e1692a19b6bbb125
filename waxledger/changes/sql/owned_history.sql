-- Every version of every copy.
SELECT
    user_name, album_title, release_year, format, edition_year, country, version, condition,
    changed_at AS valid_from, next_changed_at AS valid_to
FROM copy_timeline
WHERE operation <> 'DELETE'
