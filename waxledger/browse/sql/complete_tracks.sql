-- The rows of the track feed with a title and a duration.
SELECT album_id, track_title, duration
FROM raw_tracks
WHERE length(track_title) > 0 AND duration IS NOT NULL
