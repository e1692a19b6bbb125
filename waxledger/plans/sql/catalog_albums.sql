-- One album per title and year.
SELECT album_title, release_year, cover_url, artist_name
FROM sound_album_rows
QUALIFY 1 = row_number() OVER (
    PARTITION BY album_title, release_year ORDER BY cover_url NULLS LAST, artist_name
)
