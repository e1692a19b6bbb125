-- The logged inserts that name a user and an album, each once.
SELECT DISTINCT change_id, changed_at, table_name, user_name, album_title, release_year, condition
FROM collection_changes
WHERE operation = 'INSERT'
    AND user_name IS NOT NULL
    AND album_title IS NOT NULL
    AND release_year IS NOT NULL
