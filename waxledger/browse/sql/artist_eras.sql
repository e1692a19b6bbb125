-- The mean known release year of each artist's albums.
SELECT artist_name, avg(release_year) AS mean_year
FROM catalog_albums
WHERE release_year > 0
GROUP BY ALL
