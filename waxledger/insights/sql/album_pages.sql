-- One nested record per album.
SELECT
    album_title, release_year, artist_name, cover_url,
    coalesce(genres, []) AS genres,
    coalesce(tracks, []) AS tracks,
    coalesce(editions, []) AS editions,
    total_seconds
FROM catalog_albums
NATURAL LEFT JOIN (
    SELECT album_title, release_year, list(genre ORDER BY genre) AS genres
    FROM trimmed_genres GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT
        album_title, release_year,
        list(struct_pack(track_title, duration_seconds) ORDER BY track_title) AS tracks
    FROM catalog_tracks GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT
        album_title, release_year,
        list_sort(list(struct_pack(edition_year, format, country))) AS editions
    FROM catalog_editions GROUP BY ALL
)
NATURAL LEFT JOIN playing_times
