-- All albums, newest first.
SELECT *
FROM catalog_albums
ORDER BY release_year DESC, album_title
