-- The titles and artists on the usual owner's wishlist.
SELECT album_title, artist_name
FROM catalog_wishlist
SEMI JOIN usual_owner USING (user_name)
JOIN catalog_albums USING (album_title, release_year)
