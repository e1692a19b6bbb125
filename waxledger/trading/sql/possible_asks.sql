-- For two different users, how many albums the one wishes for and the other owns.
SELECT w.user_name AS wisher, s.user_name AS owner, count(*) AS n_albums
FROM catalog_wishlist AS w
JOIN shelves AS s USING (album_title, release_year)
WHERE w.user_name <> s.user_name
GROUP BY ALL
