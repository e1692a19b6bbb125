-- Each spelling of a duration, and how it is read.
SELECT duration, count(*) AS n_rows, duration_seconds
FROM typed_tracks
GROUP BY ALL
