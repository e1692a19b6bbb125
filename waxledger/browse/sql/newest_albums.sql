-- The albums of the latest release year.
SELECT *
FROM catalog_albums
QUALIFY 1 = rank() OVER (ORDER BY release_year DESC)
