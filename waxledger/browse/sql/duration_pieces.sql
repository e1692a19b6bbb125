-- Each spelling of a duration, and its first two pieces.
SELECT
    duration,
    count(*) AS n_rows,
    string_split(duration || ':', ':')[1] AS minutes_text,
    string_split(duration || ':', ':')[2] AS seconds_text
FROM raw_tracks
GROUP BY duration
