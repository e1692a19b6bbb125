-- Keys that a feed delivers more than once, and in how many variants.
WITH keyed (feed, key_values, other_values) AS (
    SELECT 'albums', [album_title, release_year],
        [album_id, artist_id, artist_name, artist_url, genres, cover_url]
    FROM raw_albums
    UNION ALL SELECT 'tracks', [album_id, track_title], [duration] FROM raw_tracks
    UNION ALL SELECT 'editions', [album_id, edition_year, country, format], [] FROM raw_editions
    UNION ALL SELECT 'users', [user_name], [full_name, email, password] FROM raw_users
    UNION ALL SELECT 'wishlist', [user_name, album_title, release_year], [] FROM raw_wishlist
    UNION ALL
    SELECT 'owned', [user_name, album_title, release_year, edition_year, country, format],
        [condition]
    FROM raw_owned
)
SELECT feed, key_values, count(*) AS n_rows, count(DISTINCT other_values) AS n_variants
FROM keyed
WHERE list_count(key_values) = len(key_values)
GROUP BY ALL
HAVING n_rows > 1
