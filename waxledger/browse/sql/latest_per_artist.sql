-- Each artist's albums of their latest release year.
SELECT *
FROM catalog_albums
QUALIFY 1 = rank() OVER (PARTITION BY artist_name ORDER BY release_year DESC)
