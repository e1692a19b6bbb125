-- The rows that go, and the actors that are masked, when the closed accounts are erased.
WITH closed AS (
    SELECT old_name FROM key_requests WHERE table_name = 'users' AND operation = 'DELETE'
), mentions AS (
    SELECT 'users' AS table_name, user_name, NULL AS actor FROM catalog_users
    UNION ALL SELECT 'owned', user_name, NULL FROM catalog_owned
    UNION ALL SELECT 'wishlist', user_name, NULL FROM catalog_wishlist
    UNION ALL SELECT 'raw_users', user_name, NULL FROM raw_users
    UNION ALL SELECT 'raw_owned', user_name, NULL FROM raw_owned
    UNION ALL SELECT 'raw_wishlist', user_name, NULL FROM raw_wishlist
    UNION ALL SELECT 'collection_changes', user_name, actor FROM collection_changes
    UNION ALL SELECT 'audit_log', NULL, actor FROM audit_log
    UNION ALL SELECT
        'feed_lines',
        CASE
            WHEN status <> 'ok' THEN NULL
            WHEN feed = 'users' THEN fields[2]
            WHEN feed IN ('owned', 'wishlist') THEN fields[1] END,
        NULL
    FROM feed_lines
    LEFT JOIN delivered_records USING (file_id, line_no, feed)
), judged AS (
    SELECT
        table_name,
        coalesce(user_name IN (SELECT * FROM closed), false) AS removed,
        actor IN (SELECT * FROM closed) AS named
    FROM mentions
)
SELECT
    table_name,
    count(*) AS n_before,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (named AND NOT removed) AS n_masked,
    count(*) FILTER (NOT removed) AS n_after
FROM judged
GROUP BY table_name
