-- New wishes with the same user's purchases of the album within 30 days.
SELECT
    wish.change_id AS wish_id,
    purchase.change_id AS purchase_id,
    user_name, album_title, release_year,
    wish.changed_at AS wished_at,
    purchase.changed_at AS purchased_at
FROM additions AS wish
JOIN additions AS purchase USING (user_name, album_title, release_year)
WHERE wish.table_name = 'wishlist'
    AND purchase.table_name = 'owned'
    AND purchase.changed_at BETWEEN wish.changed_at AND wish.changed_at + INTERVAL 30 DAYS
