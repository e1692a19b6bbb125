-- Names without an account, their rows, and the registered names with the same stem.
WITH unknown AS (
    SELECT
        user_name,
        count(*) FILTER (is_owned) AS n_owned_rows,
        count(*) FILTER (NOT is_owned) AS n_wish_rows
    FROM (
        SELECT user_name, true AS is_owned FROM raw_owned
        UNION ALL SELECT user_name, false FROM raw_wishlist
    )
    ANTI JOIN raw_users USING (user_name)
    WHERE user_name IS NOT NULL
    GROUP BY ALL
),
stems AS (
    SELECT
        regexp_replace(lower(user_name), '[0-9]+$', '') AS stem,
        list(DISTINCT user_name ORDER BY user_name) AS names
    FROM raw_users
    GROUP BY ALL
)
SELECT unknown.*, coalesce(names, []) AS candidates
FROM unknown
LEFT JOIN stems ON stem = regexp_replace(lower(user_name), '[0-9]+$', '') AND stem <> ''
