-- The track feed with its duration read as seconds.
SELECT
    *,
    CASE WHEN regexp_matches(duration || ':', '^([[:space:]]*[+-]?[0-9]+[[:space:]]*:){2}')
        THEN 60::BIGINT * TRY_CAST(split_part(duration, ':', 1) AS INTEGER)
            + TRY_CAST(split_part(duration, ':', 2) AS INTEGER) END AS duration_seconds
FROM raw_tracks
