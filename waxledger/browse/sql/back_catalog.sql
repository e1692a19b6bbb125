-- The albums known to be released before 2000.
SELECT *
FROM catalog_albums
WHERE release_year BETWEEN 1 AND 1999
