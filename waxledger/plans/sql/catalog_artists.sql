-- One artist per name.
SELECT artist_name, min(artist_url) AS artist_url
FROM sound_album_rows
GROUP BY artist_name
