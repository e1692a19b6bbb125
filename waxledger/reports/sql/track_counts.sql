-- Albums of known year with more than five tracks.
SELECT album_title, release_year, n_tracks
FROM playing_times
WHERE release_year > 0 AND n_tracks > 5
ORDER BY n_tracks DESC, album_title, release_year
