-- The rows of the album feed that the load accepts.
SELECT *
FROM typed_albums
WHERE album_title IS NOT NULL AND release_year IS NOT NULL AND artist_name IS NOT NULL
