-- The artists who have an address.
SELECT *
FROM catalog_artists
WHERE artist_url IS NOT NULL
