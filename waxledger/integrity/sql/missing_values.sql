-- Feed rows with a null in a required column.
WITH checked (feed, required, required_values, fields) AS (
    SELECT 'albums',
        ['album_title', 'release_year', 'artist_name'], [album_title, release_year, artist_name],
        [album_id, album_title, release_year, artist_id, artist_name, artist_url, genres, cover_url]
    FROM raw_albums
    UNION ALL
    SELECT 'tracks',
        ['track_title', 'duration'], [track_title, duration], [album_id, track_title, duration]
    FROM raw_tracks
    UNION ALL
    SELECT 'editions',
        ['edition_year', 'country', 'format'], [edition_year, country, format],
        [album_id, edition_year, country, format]
    FROM raw_editions
    UNION ALL
    SELECT 'users',
        ['full_name', 'user_name', 'email', 'password'], [full_name, user_name, email, password],
        [full_name, user_name, email]
    FROM raw_users
    UNION ALL
    SELECT 'owned',
        ['user_name', 'album_title', 'release_year', 'edition_year', 'country', 'format'],
        [user_name, album_title, release_year, edition_year, country, format],
        [user_name, album_title, release_year, edition_year, country, format, condition]
    FROM raw_owned
    UNION ALL
    SELECT 'wishlist',
        ['user_name', 'album_title', 'release_year'], [user_name, album_title, release_year],
        [user_name, album_title, release_year]
    FROM raw_wishlist
)
SELECT feed, [name FOR name, i IN required IF required_values[i] IS NULL] AS null_columns, fields
FROM checked
WHERE list_count(required_values) < len(required)
