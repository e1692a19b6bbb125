-- The number of editions of each album that has any.
SELECT album_title, release_year, count(*) AS n_editions
FROM catalog_editions
GROUP BY ALL
