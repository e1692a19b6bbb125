-- The artists of accepted album rows whom the catalog album does not name.
SELECT
    album_title, release_year,
    kept.artist_name AS kept_artist,
    source.artist_name AS dropped_artist,
    count(*) AS n_rows
FROM sound_album_rows AS source
JOIN catalog_albums AS kept USING (album_title, release_year)
WHERE source.artist_name <> kept.artist_name
GROUP BY ALL
