-- The first and last known edition year of each album.
SELECT album_title, release_year, min(edition_year) AS first_year, max(edition_year) AS last_year
FROM catalog_editions
WHERE edition_year > 0
GROUP BY ALL
