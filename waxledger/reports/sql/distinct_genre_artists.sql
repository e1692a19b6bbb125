-- Each artist who has an album with the trimmed genre Electronic.
SELECT DISTINCT artist_name
FROM catalog_albums
SEMI JOIN (FROM trimmed_genres WHERE genre = 'Electronic') USING (album_title, release_year)
