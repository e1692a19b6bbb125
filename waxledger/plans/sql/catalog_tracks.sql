-- One track per album and title, with its shortest duration.
SELECT track_title, album_title, release_year, min(duration_seconds) AS duration_seconds
FROM typed_tracks
JOIN sound_album_rows USING (album_id)
WHERE length(track_title) > 0 AND duration_seconds IS NOT NULL
GROUP BY ALL
