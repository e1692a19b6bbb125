-- The albums released from 1970 to 1972.
SELECT *
FROM catalog_albums
WHERE release_year IN (1970, 1971, 1972)
