-- The changes to collections that count, each once.
SELECT DISTINCT
    user_name, album_title, release_year, format, edition_year, country, condition,
    operation, changed_at, change_id
FROM collection_changes
SEMI JOIN catalog_users USING (user_name)
SEMI JOIN catalog_editions USING (album_title, release_year, format, edition_year, country)
WHERE table_name = 'owned' AND operation IN ('INSERT', 'UPDATE', 'DELETE')
