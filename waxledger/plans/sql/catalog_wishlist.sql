-- One row per registered user and catalog album that they wish for.
SELECT DISTINCT album_title, release_year, user_name
FROM typed_wishlist
SEMI JOIN catalog_users USING (user_name)
SEMI JOIN catalog_albums USING (album_title, release_year)
