-- Each track's length beside the playing time of its album.
SELECT
    *,
    sum(duration_seconds) OVER (PARTITION BY album_title, release_year)::BIGINT AS total_seconds
FROM catalog_tracks
