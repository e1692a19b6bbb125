-- The key of every user, artist, album and edition as a list of texts.
SELECT 'users' AS table_name, [user_name] AS key FROM catalog_users
UNION ALL SELECT 'artists', [artist_name] FROM catalog_artists
UNION ALL SELECT 'albums', [album_title, release_year::TEXT] FROM catalog_albums
UNION ALL
SELECT 'editions', [album_title, release_year::TEXT, format, edition_year::TEXT, country]
FROM catalog_editions
