-- The audit entries for one application of the user deliveries and the change log.
WITH differences (table_name, operation) AS (
    SELECT 'users', if(action = 'inserted', 'INSERT', 'UPDATE')
    FROM upsert_users WHERE action <> 'unchanged'
    UNION ALL
    SELECT 'owned', operation FROM owned_differences
    UNION ALL
    SELECT 'wishlist', 'INSERT'
    FROM merged_wishlist ANTI JOIN catalog_wishlist USING (album_title, release_year, user_name)
    UNION ALL
    SELECT 'wishlist', 'DELETE'
    FROM catalog_wishlist ANTI JOIN merged_wishlist USING (album_title, release_year, user_name)
)
SELECT
    row_number() OVER (ORDER BY table_name, operation) AS audit_id,
    table_name,
    operation,
    'feed_loader' AS actor,
    TIMESTAMP '2025-05-01 00:00:00' AS changed_at,
    count(*) AS n_rows
FROM differences
GROUP BY table_name, operation
