-- Added copies of albums that other users wish for.
SELECT
    change_id, changed_at, added.user_name, album_title, release_year, condition,
    count(*) AS n_wishers
FROM additions AS added
JOIN catalog_wishlist AS wish USING (album_title, release_year)
WHERE table_name = 'owned' AND wish.user_name <> added.user_name
GROUP BY ALL
