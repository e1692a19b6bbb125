-- The playing time of the albums known to be released before 2000.
SELECT album_title, release_year, total_seconds
FROM playing_times
WHERE release_year BETWEEN 1 AND 1999
ORDER BY release_year, album_title
