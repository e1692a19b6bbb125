-- All copies and wishes after the users have been renamed.
SELECT
    held.* REPLACE (coalesce(new_key[1], user_name) AS user_name),
    new_key IS NOT NULL AS renamed
FROM (
    SELECT 'owned' AS table_name, * FROM catalog_owned
    UNION ALL BY NAME
    SELECT 'wishlist' AS table_name, * FROM catalog_wishlist
) AS held
LEFT JOIN applied_key_changes ON changed_table = 'users' AND old_key = [user_name]
