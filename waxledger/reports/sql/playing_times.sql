-- The number and the summed seconds of each album's tracks.
SELECT
    album_title, release_year,
    count(*) AS n_tracks, sum(duration_seconds)::BIGINT AS total_seconds
FROM catalog_tracks
GROUP BY ALL
