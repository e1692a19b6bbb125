-- The editions of the albums released from 1970 to 1972.
SELECT album_title, release_year, artist_name, format, edition_year, country
FROM catalog_albums
JOIN catalog_editions USING (album_title, release_year)
WHERE release_year IN (1970, 1971, 1972)
ORDER BY release_year, album_title, format, edition_year, country
