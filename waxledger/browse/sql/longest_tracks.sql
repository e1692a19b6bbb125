-- The longest tracks of each album.
SELECT album_title, release_year, track_title, duration_seconds
FROM catalog_tracks
QUALIFY 1 = rank() OVER (PARTITION BY album_title, release_year ORDER BY duration_seconds DESC)
