-- Each user's albums with the most playing time, every copy counted.
SELECT user_name, album_title, release_year, n_copies * p.total_seconds AS total_seconds
FROM shelves
JOIN playing_times AS p USING (album_title, release_year)
QUALIFY 1 = rank() OVER (PARTITION BY user_name ORDER BY n_copies * p.total_seconds DESC)
ORDER BY user_name, album_title, release_year
