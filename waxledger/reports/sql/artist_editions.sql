-- Artists with more than five editions.
SELECT artist_name, count(*) AS n_editions
FROM catalog_editions
JOIN catalog_albums USING (album_title, release_year)
GROUP BY ALL
HAVING n_editions > 5
