-- The albums of unknown release year.
SELECT *
FROM catalog_albums
WHERE release_year <= 0
