-- Parents that feed rows name but the catalog lacks.
WITH unresolved (relation, key_values) AS (
    SELECT 'tracks_albums', [album_id] FROM raw_tracks ANTI JOIN sound_album_rows USING (album_id)
    UNION ALL
    SELECT 'editions_albums', [album_id]
    FROM raw_editions ANTI JOIN sound_album_rows USING (album_id)
    UNION ALL
    SELECT 'owned_users', [user_name] FROM raw_owned ANTI JOIN catalog_users USING (user_name)
    UNION ALL
    SELECT 'wishlist_users', [user_name] FROM raw_wishlist ANTI JOIN catalog_users USING (user_name)
    UNION ALL
    SELECT 'owned_editions', [album_title, release_year::TEXT, format, edition_year::TEXT, country]
    FROM typed_owned
    ANTI JOIN catalog_editions USING (album_title, release_year, format, edition_year, country)
    UNION ALL
    SELECT 'wishlist_albums', [album_title, release_year::TEXT]
    FROM typed_wishlist ANTI JOIN catalog_albums USING (album_title, release_year)
)
SELECT relation, key_values, count(*) AS n_rows
FROM unresolved
WHERE list_count(key_values) = len(key_values)
GROUP BY ALL
