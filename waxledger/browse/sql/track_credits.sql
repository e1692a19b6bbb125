-- Each track with the artist of its album.
SELECT track_title, album_title, release_year, artist_name
FROM catalog_tracks NATURAL JOIN catalog_albums
