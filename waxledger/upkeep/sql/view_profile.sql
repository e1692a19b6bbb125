-- The rows, nulls and distinct values of every catalog column after the change log.
WITH cells AS (
    SELECT 'artists' AS view_name, to_json(t) AS cell FROM catalog_artists AS t
    UNION ALL SELECT 'albums', to_json(t) FROM catalog_albums AS t
    UNION ALL SELECT 'genres', to_json(t) FROM catalog_genres AS t
    UNION ALL SELECT 'tracks', to_json(t)
        FROM (SELECT * RENAME (duration_seconds AS duration) FROM catalog_tracks) AS t
    UNION ALL SELECT 'editions', to_json(t) FROM catalog_editions AS t
    UNION ALL SELECT 'users', to_json(t) FROM catalog_users AS t
    UNION ALL SELECT 'owned', to_json(t) FROM merged_owned AS t
    UNION ALL SELECT 'wishlist', to_json(t) FROM merged_wishlist AS t
)
SELECT
    view_name, column_name,
    count(*) AS n_rows,
    if(column_name = 'artist_url', NULL, count(*) - count(cell ->> column_name)) AS n_null,
    if(column_name = 'artist_url', NULL, count(DISTINCT cell ->> column_name)) AS n_distinct
FROM (SELECT *, unnest(json_keys(cell)) AS column_name FROM cells)
WHERE column_name <> 'last_change_id'
GROUP BY view_name, column_name
