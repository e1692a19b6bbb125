-- The distinct complete editions of every album.
SELECT DISTINCT album_title, release_year, format, edition_year, country
FROM typed_editions
JOIN sound_album_rows USING (album_id)
WHERE format IS NOT NULL AND edition_year IS NOT NULL AND country IS NOT NULL
