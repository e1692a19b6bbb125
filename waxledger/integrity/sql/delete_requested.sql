-- The answer to every request for a deletion.
WITH children (table_name, old_key) AS (
    SELECT 'users', [user_name] FROM catalog_owned
    UNION ALL SELECT 'users', [user_name] FROM catalog_wishlist
    UNION ALL SELECT 'artists', [artist_name] FROM catalog_albums
    UNION ALL SELECT 'albums', [album_title, release_year::TEXT] FROM catalog_tracks
    UNION ALL SELECT 'albums', [album_title, release_year::TEXT] FROM catalog_editions
    UNION ALL SELECT 'albums', [album_title, release_year::TEXT] FROM catalog_wishlist
    UNION ALL
    SELECT 'editions', [album_title, release_year::TEXT, format, edition_year::TEXT, country]
    FROM catalog_owned
)
SELECT
    request_id,
    r.table_name,
    CASE WHEN key IS NULL THEN 'missing' WHEN n > 0 THEN 'blocked' ELSE 'deleted' END AS status,
    coalesce(n, 0) AS n_children
FROM requested_keys AS r
LEFT JOIN (SELECT *, count(*) AS n FROM children GROUP BY ALL) USING (table_name, old_key)
LEFT JOIN parent_keys AS p ON p.table_name = r.table_name AND p.key = r.old_key
WHERE operation = 'DELETE'
