-- The greatest length of any track.
SELECT max(duration_seconds) AS max_seconds
FROM catalog_tracks
