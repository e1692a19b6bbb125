-- Writing the track feed to files and reading it back changes nothing.
SELECT album_id, track_title, duration
FROM raw_tracks
