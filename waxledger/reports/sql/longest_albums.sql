-- The albums of known year with the greatest playing time.
SELECT album_title, release_year, total_seconds
FROM playing_times
WHERE release_year > 0
QUALIFY 1 = rank() OVER (ORDER BY total_seconds DESC)
