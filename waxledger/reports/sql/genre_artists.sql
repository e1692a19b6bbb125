-- The artist of each album with the untrimmed genre Electronic.
SELECT artist_name
FROM catalog_albums
SEMI JOIN (FROM catalog_genres WHERE genre = 'Electronic') USING (album_title, release_year)
