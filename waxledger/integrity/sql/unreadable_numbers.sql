-- Years and durations that cannot be read, with the number of rows that hold each.
WITH readings (feed, column_name, value, reading) AS (
    SELECT 'albums', 'release_year', release_year_text, release_year FROM typed_albums
    UNION ALL SELECT 'tracks', 'duration', duration, duration_seconds FROM typed_tracks
    UNION ALL SELECT 'editions', 'edition_year', edition_year_text, edition_year FROM typed_editions
    UNION ALL SELECT 'owned', 'release_year', release_year_text, release_year FROM typed_owned
    UNION ALL SELECT 'owned', 'edition_year', edition_year_text, edition_year FROM typed_owned
    UNION ALL SELECT 'wishlist', 'release_year', release_year_text, release_year FROM typed_wishlist
)
SELECT feed, column_name, value, count(*) AS n_rows
FROM readings
WHERE value IS NOT NULL AND reading IS NULL
GROUP BY ALL
