-- Each album with the addresses of its cover and its artist.
SELECT album_title, release_year, artist_name, cover_url, artist_url
FROM catalog_albums NATURAL JOIN catalog_artists
