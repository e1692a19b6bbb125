-- Genres without outer spaces or empty names.
SELECT DISTINCT album_title, release_year, trim(genre, ' ') AS genre
FROM catalog_genres
WHERE trim(genre, ' ') <> ''
