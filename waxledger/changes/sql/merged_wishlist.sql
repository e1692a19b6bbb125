-- The wishes that are present after the change log.
WITH deciding AS (
    SELECT album_title, release_year, user_name, operation, change_id
    FROM collection_changes
    SEMI JOIN catalog_users USING (user_name)
    SEMI JOIN catalog_albums USING (album_title, release_year)
    WHERE table_name = 'wishlist' AND operation IN ('INSERT', 'DELETE')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY album_title, release_year, user_name ORDER BY changed_at DESC, change_id DESC
    )
)
SELECT album_title, release_year, user_name, change_id AS last_change_id
FROM catalog_wishlist
FULL JOIN deciding USING (album_title, release_year, user_name)
WHERE operation IS DISTINCT FROM 'DELETE'
